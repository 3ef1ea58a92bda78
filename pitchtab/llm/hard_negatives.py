"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Each positive of an anchor opens a window of scores, from a share of its own score up to that score,
and the windows overlap. The positives' scores, as upper limits, cut all scores into disjoint slots.
Every task keeps the best few rows of each slot, these are merged, and a window's answer is
the best few of its own slot and all lower ones, less what lies below the window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtab.llm.blocks import compare_in_blocks
from pitchtab.session import cut_lineage

POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this many hundredths of its positive.
LEAST_PERCENT = 80
#: Vector components become whole numbers: this many steps to 1.
STEPS = 256
#: Numbers that a block of vectors holds at most.
BLOCK_NUMBERS = 4_000_000
#: Scores computed at a time.
SCORES = 2_000_000

_FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, by floating point where that is exact."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def _table(parts: list[tuple]) -> pa.Table:
    if not parts:
        return _FOUND.empty_table()
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, _FOUND.types, strict=True)], schema=_FOUND)


def _scored(rows: pa.Table, anchors: pa.Table):
    """For each anchor: its place, and its scores with all rows of the block."""
    vectors, asking = _matrix(rows["vector"]), _matrix(anchors["vector"])
    step = max(SCORES // len(vectors), 1)
    for start in range(0, len(asking), step):
        yield from enumerate(inner_products(asking[start : start + step], vectors), start)


def best_positives(k: int):
    """Compares blocks: the ``k`` best other rows of each anchor's own label, all in slot 0."""

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
        parts = []
        for i, scores in _scored(rows, anchors):
            own = np.flatnonzero((labels == anchor_labels[i]) & (ids != anchor_ids[i]))
            own = own[_best(scores[own], ids[own], k)]
            parts.append((np.full(len(own), anchor_ids[i]), np.zeros(len(own)), ids[own], scores[own]))
        return _table(parts)

    return compare


def best_per_slot(k: int, least_percent: int):
    """Compares blocks: the ``k`` best rows of other labels in each slot of each anchor.

    Slot n holds the scores that n of the anchor's positives reach.
    """

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
        limits = anchors["limits"].to_pylist()
        parts = []
        for i, scores in _scored(rows, anchors):
            rising = np.sort(np.array(limits[i], np.int64))
            inside = (labels != anchor_labels[i]) & (scores <= rising[-1]) & (100 * scores >= least_percent * rising[0])
            near = np.flatnonzero(inside)
            slots = len(rising) - np.searchsorted(rising, scores[near])
            for slot in np.unique(slots):
                own = near[slots == slot]
                own = own[_best(scores[own], ids[own], k)]
                parts.append((np.full(len(own), anchor_ids[i]), np.full(len(own), slot), ids[own], scores[own]))
        return _table(parts)

    return compare


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(
    df: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """Each anchor's positives with their hard negatives: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    A score is the inner product of two vectors in whole steps of 1/256. An anchor's positives are the
    best other rows of its label; a positive's negatives are the best rows of other labels that
    score at least ``least_percent`` hundredths of it and no more than it. Ties go to smaller ids. A
    positive without negatives gives no row, and so does one with a score below 0, whose window is
    empty. Rows without id, label or usable vector take no part, nor do vectors of another length
    than most. An empty table gives no rows; other columns are ignored.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(STEPS * x.cast("double")))
    vectors = df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor")
    )
    vectors = cut_lineage(vectors)
    usual = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    length = usual["length"] if usual else 1
    vectors = vectors.where(F.size("vector") == length)
    rows = vectors.drop("is_anchor")
    anchors = vectors.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    most = max(BLOCK_NUMBERS // length, 1)

    def against_all(asking: DataFrame, compare) -> DataFrame:
        return compare_in_blocks(rows, asking, compare, _FOUND, "vec_id", "anchor_id", most, most)

    found = against_all(anchors, best_positives(positives))
    chosen = cut_lineage(
        _first(found, positives, "anchor_id").select(
            "anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        )
    )
    limits = chosen.groupBy("anchor_id").agg(F.collect_list("positive_score").alias("limits"))
    slots = against_all(cut_lineage(anchors.join(limits, "anchor_id")), best_per_slot(negatives, least_percent))
    best = _first(slots, negatives, "anchor_id", "slot").drop("rank")
    # A positive's window reaches from its own slot down; the lower end cuts off a tail only.
    windows = best.withColumn("place", F.explode(F.sequence(F.lit(1), "slot")))
    return (
        _first(windows, negatives, "anchor_id", "place")
        .join(chosen, ["anchor_id", "place"])
        .where(F.col("score") * 100 >= F.col("positive_score") * least_percent)
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
