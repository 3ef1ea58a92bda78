"""Match the columns of one season's archive file with those of the next, where names changed.

Columns with names that occur equally often in both files are the same. The others are told by their values:
numeric columns by how far their distributions differ, text columns by the values that they share. Each
column is reduced to its distinct values before any two are compared, and only columns left
without a partner by name are compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtab.operators.archive import as_number
from pitchtab.session import cut_lineage

#: Columns further apart than this are different columns.
MOST_DISTANCE = 0.3

_PAIR = ["topic", "season", "col_idx", "next_col_idx"]


def distribution_distance(a: dict[float, int], b: dict[float, int]) -> float:
    """Greatest difference between the shares of numbers up to any x, of two columns given as counts by number."""
    values = np.union1d(list(a), list(b))
    shares = [np.cumsum([c.get(v, 0) for v in values]) / sum(c.values()) for c in (a, b)]
    return float(np.abs(shares[0] - shares[1]).max())


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["numbers"].to_pylist(), batch["next_numbers"].to_pylist(), strict=True)
        found = [distribution_distance(*({v["number"]: v["n"] for v in side} for side in pair)) for pair in pairs]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in _PAIR), pa.array(found, pa.float64())], [*_PAIR, "distance"])


def _profiles(cells: DataFrame) -> DataFrame:
    """One row per column: whether it is numeric, its numbers with their counts, and its distinct texts."""
    column = ["topic", "season", "col_idx"]
    values = cells.where(F.col("value").isNotNull()).groupBy(*column, "value").agg(F.count("*").alias("n"))
    values = values.withColumn("number", as_number(F.col("value")))
    kinds = values.groupBy(*column).agg((2 * F.sum(F.when(F.col("number").isNotNull(), F.col("n")).otherwise(0)) >= F.sum("n")).alias("numeric"))
    # 0.0 turns a negative zero into zero; equal numbers may be written in several ways.
    numbers = values.where("number IS NOT NULL").groupBy(*column, (F.col("number") + 0.0).alias("number")).agg(F.sum("n").alias("n"))
    numbers = numbers.groupBy(*column).agg(F.collect_list(F.struct("number", "n")).alias("numbers"))
    texts = values.groupBy(*column).agg(F.collect_list("value").alias("texts"))
    return kinds.join(numbers, column, "left").join(texts, column).select(
        *column,
        "numeric",
        F.when(F.col("numeric"), F.col("numbers")).alias("numbers"),
        F.when(~F.col("numeric"), F.col("texts")).alias("texts"),
    )


def _one_to_one(pairs: pa.Table) -> pa.Table:
    """The closest pair of columns, then the closest of those left, and so on."""
    rows = sorted(pairs.to_pylist(), key=lambda p: (p["distance"], p["col_idx"], p["next_col_idx"]))
    used, used_next, chosen = set(), set(), []
    for row in rows:
        if row["col_idx"] not in used and row["next_col_idx"] not in used_next:
            used.add(row["col_idx"])
            used_next.add(row["next_col_idx"])
            chosen.append(row)
    return pa.Table.from_pylist(chosen, pairs.schema)


def _columns(headers: DataFrame) -> DataFrame:
    """One row per column, with its number among columns of that name and how many there are."""
    same = Window.partitionBy("topic", "season", "column_name")
    listed = headers.select("topic", "season", "next_season", F.posexplode("header").alias("col_idx", "column_name"))
    return listed.select(
        "*", F.row_number().over(same.orderBy("col_idx")).alias("nth"), F.count("*").over(same).alias("times")
    )


def match_columns(headers: DataFrame, cells: DataFrame) -> DataFrame:
    """Every column of each file and of its successor, paired where they are the same.

    ``headers`` has one row per file (``season``, ``topic``, ``header``), ``cells`` the good records' fields as
    ``season``, ``topic``, ``col_idx``, ``value``. A topic's next file may be several seasons later.
    Columns: topic, season, next_season, col_idx, next_col_idx, column_name, next_column_name, matched_by, distance.
    """
    by_season = Window.partitionBy("topic").orderBy("season")
    files = headers.select("topic", "season", "header", F.lead("season").over(by_season).alias("next_season"), F.lag("season").over(by_season).alias("earlier"))
    ours = _columns(files.where("next_season IS NOT NULL"))
    # A column of the next file goes by the season of the file before it.
    theirs = files.where("earlier IS NOT NULL").select("topic", F.col("earlier").alias("season"), F.col("season").alias("next_season"), "header")
    theirs = _columns(theirs).withColumnsRenamed({"col_idx": "next_col_idx", "column_name": "next_column_name"})
    file = ["topic", "season", "next_season"]
    by_name = cut_lineage(
        ours.join(theirs.withColumn("column_name", F.col("next_column_name")), [*file, "column_name", "nth", "times"], "full").select(
            *file, "col_idx", "next_col_idx", F.when(F.col("col_idx").isNotNull(), F.col("column_name")).alias("column_name"), "next_column_name"
        )
    )
    paired = F.col("col_idx").isNotNull() & F.col("next_col_idx").isNotNull()
    left, right = by_name.where("next_col_idx IS NULL"), by_name.where("col_idx IS NULL")
    profiles = cut_lineage(_profiles(cells))
    known = profiles.join(left.select("topic", "season", "col_idx", "next_season"), ["topic", "season", "col_idx"])
    following = profiles.select("topic", F.col("season").alias("next_season"), *[F.col(c).alias(f"next_{c}") for c in ("col_idx", "numeric", "numbers", "texts")])
    following = following.join(right.select("topic", "next_season", "next_col_idx"), ["topic", "next_season", "next_col_idx"])
    # Columns of different kinds, or without values, are too far apart to be compared.
    candidates = known.join(following, ["topic", "next_season"]).where("numeric = next_numeric")
    numeric = candidates.where("numeric").mapInArrow(_distances, "topic string, season int, col_idx int, next_col_idx int, distance double")
    shared = F.size(F.array_intersect("texts", "next_texts")) / F.size(F.array_union("texts", "next_texts"))
    textual = candidates.where("NOT numeric").select(*_PAIR, (1 - shared).alias("distance"))
    near = numeric.unionByName(textual).withColumn("distance", F.round("distance", 6)).where(F.col("distance") <= MOST_DISTANCE)
    chosen = cut_lineage(near.groupBy("topic", "season").applyInArrow(_one_to_one, near.schema))
    here = left.select(*file, "col_idx", "column_name").join(chosen, ["topic", "season", "col_idx"], "left")
    names = right.select("topic", "season", "next_col_idx", "next_column_name")
    by_values = here.join(names, ["topic", "season", "next_col_idx"], "left")
    rest = right.join(chosen, ["topic", "season", "next_col_idx"], "left_anti")
    no_distance = F.lit(None).cast("double").alias("distance")
    columns = [*file, "col_idx", "next_col_idx", "column_name", "next_column_name"]
    return (
        by_name.where(paired).select(*columns, F.lit("name").alias("matched_by"), no_distance)
        .unionByName(by_values.select(*columns, F.when(F.col("next_col_idx").isNotNull(), "values").alias("matched_by"), "distance"))
        .unionByName(rest.select(*columns, F.lit(None).cast("string").alias("matched_by"), no_distance))
    )
