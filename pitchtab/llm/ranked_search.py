"""Ranked lexical search of a set of queries over all documents.

Every text is reduced once to its terms and their counts. Documents are then searched in blocks: for
each query, bitmaps of its terms over the block give every document a mask of the terms that it holds, and
documents with the same mask form a group. A group's best possible score follows from its mask, so
groups are scored from the highest bound down, until the next bound is below the score of
the last place. All arithmetic but the logarithm of a term's weight is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtab.llm.blocks import compare_in_blocks
from pitchtab.session import cut_lineage

BEST = 50
#: Documents and queries in a block at most.
DOCUMENTS, QUERIES = 16_384, 1_024
#: Query terms up to this number are sent to every task, so that other terms need not be stored.
SENT_TERMS = 1_000_000

# Terms consist of digits, letters and everything outside ASCII; only A-Z are lowered.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_TERMS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))

_TERMS = "n long, terms array<long>, counts array<long>"
_FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def term_counts(text: str | None) -> Counter:
    """How often each term, as UTF-8 bytes, occurs in a text."""
    return Counter((text or "").encode().translate(_TO_TERMS).split())


def _with_terms(df: DataFrame, id_col: str, text_col: str, wanted: np.ndarray | None = None) -> DataFrame:
    """``id``, ``n`` (terms with repeats), and 64-bit hashes of the ``terms`` with their ``counts``.

    Given sorted hashes ``wanted``, only those terms are kept; ``n`` counts all.
    """
    fields = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for row_id, text in zip(batch.column("id"), batch.column("text"), strict=True):
                counts = term_counts(text.as_py())
                terms = np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts)).view(np.int64)
                numbers = np.fromiter(counts.values(), np.int64, len(counts))
                n = numbers.sum()
                if wanted is not None:
                    at = np.searchsorted(wanted, terms)
                    kept = wanted[np.minimum(at, len(wanted) - 1)] == terms if len(wanted) else np.zeros(len(terms), bool)
                    terms, numbers = terms[kept], numbers[kept]
                for column, value in zip(columns, (row_id.as_py(), n, terms, numbers), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, fields.types, strict=True)], schema=fields)

    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, f"id long, {_TERMS}")


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All list items, and the place of each one's row."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


class Postings:
    """Documents of each term in a block, with what the term adds to their score per unit of weight."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, gains: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.docs, self.gains = docs[order], gains[order]
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(terms))

    def of(self, term: int) -> slice:
        at = np.searchsorted(self.terms, term)
        found = at < len(self.terms) and self.terms[at] == term
        return slice(self.starts[at], self.ends[at]) if found else slice(0, 0)


def search_block(postings: Postings, documents: int, terms: list[int], weights: list[int], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents of a block for one query, ties by smaller id."""
    slices = [(postings.of(t), w) for t, w in zip(terms, weights, strict=True) if w > 0]
    slices = [(s, w) for s, w in slices if s.stop > s.start]
    if not slices:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    masks = np.zeros((-(-len(slices) // 64), documents), np.uint64)
    for i, (own, _) in enumerate(slices):
        masks[i // 64, postings.docs[own]] |= np.uint64(1 << i % 64)
    if len(masks) == 1:
        groups, group = np.unique(masks[0], return_inverse=True)
        groups = groups[None, :]
    else:
        groups, group = np.unique(masks, axis=1, return_inverse=True)
    group = group.ravel()
    # No document of a group scores above its terms' greatest gains.
    bounds = np.zeros(groups.shape[1], np.int64)
    for i, (own, weight) in enumerate(slices):
        held = (groups[i // 64] >> np.uint64(i % 64)) & np.uint64(1)
        bounds += held.astype(np.int64) * (weight * int(postings.gains[own].max()))
    highest_first = np.argsort(-bounds[group], kind="stable")
    limits = bounds[group[highest_first]]
    highest_first, limits = highest_first[limits > 0], limits[limits > 0]
    best, best_scores, start, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, max(4 * k, 64)
    while start < len(limits) and (len(best) < k or limits[start] >= best_scores[-1]):
        # Groups are scored whole.
        end = np.searchsorted(-limits, -limits[min(start + step, len(limits)) - 1], side="right")
        docs = np.sort(highest_first[start:end])
        scores = np.zeros(len(docs), np.int64)
        for own, weight in slices:
            holders = postings.docs[own]
            at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            scores += weight * np.where(holders[at] == docs, postings.gains[own][at], 0)
        best, best_scores = np.append(best, docs), np.append(best_scores, scores)
        order = np.lexsort((ids[best], -best_scores))[:k]
        best, best_scores = best[order], best_scores[order]
        start, step = end, 2 * step
    scored = best_scores > 0
    return best[scored], best_scores[scored]


def _search(documents: int, length: int, k: int):
    """Compares blocks: the ``k`` best documents of each query.

    ``documents`` and ``length`` are those of the whole corpus: documents with terms, and all terms.
    """

    def compare(rows: pa.Table, items: pa.Table) -> pa.Table:
        # Postings list documents in the order of their places, which the search relies on.
        ids, sizes = rows["id"].to_numpy(), rows["n"].to_numpy()
        (terms, docs), counts = _flat(rows["terms"]), _flat(rows["counts"])[0]
        spread = 50 + (50 * sizes * documents) // max(length, 1)
        postings = Postings(terms, docs, (1_000_000_000 * counts) // (1000 * counts + 20 * spread[docs]))
        parts = []
        for item in items.to_pylist():
            best, scores = search_block(postings, len(ids), item["terms"], item["weights"], ids, k)
            parts.append((np.full(len(best), item["item_id"]), ids[best], scores))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], schema=_FOUND)

    return compare


def search(
    documents: DataFrame,
    items: DataFrame,
    k: int = BEST,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowered. A term weighs more the fewer
    documents hold it, and counts more often in short documents; an item's terms count once each.
    Only scores above 0 are returned, ties by smaller ``doc_id``. Null or empty texts have no terms: such documents
    are never found and such items find nothing. Items with the same id are one item with the terms of
    all; rows without an id are left out. Other columns are ignored.
    """
    asked = _with_terms(items.where(F.col(item_id).isNotNull()), item_id, text_col)
    asked = cut_lineage(asked.select(F.col("id").alias("item_id"), F.explode("terms").alias("term")).distinct())
    vocabulary = asked.select("term").distinct()
    wanted = None
    if vocabulary.count() <= SENT_TERMS:
        wanted = np.sort(vocabulary.toArrow()["term"].to_numpy())
    index = cut_lineage(_with_terms(documents.where(F.col(doc_id).isNotNull()), doc_id, text_col, wanted))
    corpus = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    holders = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    ratio = F.lit(float(2 * corpus["documents"] + 2)) / (2 * F.col("df") + 1)
    weighted = asked.join(holders, "term").groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("term", F.floor(1000 * F.log(ratio)).alias("weight")))).alias("t")
    )
    weighted = cut_lineage(weighted.select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")))
    compare = _search(corpus["documents"], corpus["length"], k)
    found = compare_in_blocks(index.where(F.size("terms") > 0), weighted, compare, _FOUND, "id", "item_id", DOCUMENTS, QUERIES)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
