"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; near copies differ in few. Comparing all fingerprints is out of
the question, so each is mapped to the numbers of set bits in its sixteen 4-bit segments.
The Manhattan distance of two such count vectors never exceeds the number of differing bits.
A range join on the grid of count vectors therefore finds every pair that could be near, and
counting the differing bits settles each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtab.operators.components import connected_components
from pitchtab.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS, SEGMENT_BITS = 16, 4
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Hashes held at a time while a text is read.
BLOCK = 65_536


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text: a bit is set if over half of the shingles' hashes set it.

    Letters A-Z are lower-cased. Shingles are runs of ``shingle_words`` words joined by one
    space, repeats included; a shorter text is one shingle; a text without words gives 0.
    """
    words = WORD.findall(text.lower())
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at : min(at + BLOCK, n) + shingle_words - 1]
        if len(part) <= shingle_words:
            shingles = [b" ".join(part)]
        else:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64 fingerprint bits of each text as a long; null texts count as empty."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            bits = [simhash(t.as_py() or b"", shingle_words) for t in texts.cast(pa.large_binary())]
            yield pa.array(np.array(bits, np.uint64).view(np.int64), pa.int64())

    return of(text)


def _in_cells(fingerprints: DataFrame, col: str, reach: int) -> DataFrame:
    """Each fingerprint once for every grid cell at most ``reach`` steps from its count vector.

    A cell is named by the sum of its counts times powers of eight. Two cells may share a name,
    which adds a pair to verify but never loses one.
    """
    counts = sum(
        F.bit_count(F.shiftrightunsigned(col, SEGMENT_BITS * s).bitwiseAND(F.lit(15))).cast("long") * (8**s)
        for s in range(SEGMENTS)
    )
    steps = {0}
    for _ in range(reach):
        steps |= {s + sign * 8**axis for s in steps for axis in range(SEGMENTS) for sign in (1, -1)}
    return (
        fingerprints.select(F.col(col), counts.alias("at"))
        .select(col, "at", F.explode(F.array(*map(F.lit, sorted(steps)))).alias("step"))
        .select(col, (F.col("at") + F.col("step")).alias("cell"))
    )


def near_pairs(fingerprints: DataFrame, col: str = "bits", max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (``a`` < ``b``) of different fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` holds distinct longs. Count vectors at a distance of at most ``max_bits``
    have a cell between them that is half of it, rounded up, from the one at most, and half of
    it, rounded down, from the other; there they meet.
    """
    a = _in_cells(fingerprints, col, max_bits - max_bits // 2).withColumnRenamed(col, "a")
    if max_bits % 2:
        b = _in_cells(fingerprints, col, max_bits // 2).withColumnRenamed(col, "b")
        order = F.col("a") != F.col("b")
    else:
        b = a.select(F.col("a").alias("b"), "cell")
        order = F.col("a") < F.col("b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = a.join(b, "cell").where(order & close)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per input row: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints are linked, directly or through others, share a component, named
    by its smallest id; a document without links has its own id. Null texts and texts without
    words have fingerprint zero and are linked like any other. Rows with a null id are grouped
    too (the component is null only if no member has an id). Repeated rows stay repeated.
    Copies meet in one row per fingerprint before anything is compared.
    """
    marked = cut_lineage(df.select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("bits")))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min(id_col).alias("first_id")))
    groups = connected_components(near_pairs(distinct.select("bits"), "bits", max_bits))
    named = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the last join can split a fingerprint that very many documents share.
    lookup = cut_lineage(named.join(smallest, "component").select("bits", "component_id"))
    return marked.join(lookup, "bits").select(
        F.col(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``df`` with one document of each group of near copies, the one with the smallest id.

    Columns are unchanged. Rows that repeat an id are one document: they stay or go together.
    Rows without an id can't be named and stay.
    """
    groups = group_near_duplicates(df, id_col, text_col, shingle_words, max_bits)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    originals = groups.where(F.col(id_col) == F.col("component_id")).select(id_col)
    return df.join(copies.subtract(originals), id_col, "left_anti").select(df.columns)
