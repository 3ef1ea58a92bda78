"""When a player's rates settled at a new level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtab.operators.archive import as_number

#: Names of columns that hold rates: percentages, and values per 90 minutes.
RATE_NAME = r"%|90(?!s)"
#: Fewest values that make a level of their own.
LEAST = 3
_TIE = 1e-9
SERIES = ["url", "player", "squad", "raw_name"]


def level_starts(values: np.ndarray) -> list[int]:
    """Where each level of a series begins.

    The split has the least sum of squared deviations from the levels' means, plus a penalty for
    every level after the first that grows with the noise between neighbours and the length. On a tie
    the fewest levels win, then the earliest breaks. The best split of every tail of the series is found
    from those of shorter tails; ends that can't win for any longer tail are dropped on the way.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * LEAST or noise == 0:
        return [0]
    penalty = 3 * noise * np.log(n)
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    best, levels, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[n] = -penalty
    useless_to = np.full(n + 1, -1)
    ends = np.empty(0, int)
    for start in range(n - LEAST, -1, -1):
        ends = np.concatenate([[start + LEAST], ends])
        ends = ends[useless_to[ends] < start]
        rest = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + best[ends]
        tied = ends[rest <= rest.min() + _TIE]
        chosen = tied[np.argmin(levels[tied])]
        best[start], levels[start], end[start] = rest.min() + penalty, levels[chosen] + 1, chosen
        # A break at ``start`` beats these ends for every tail that can have one there.
        useless_to[ends[rest > best[start] + 10 * _TIE]] = start - LEAST
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def rates(rows: DataFrame) -> DataFrame:
    """``body_key``, ``player``, ``squad`` and ``rates`` (raw_name, value) of the rows of ``refetch_changes.known_rows``.

    Of repeated players the topmost row counts, of repeated names the leftmost column.
    """
    cells = F.zip_with("row.names", "row.values", lambda name, value: F.struct(name.alias("raw_name"), as_number(value).alias("value")))
    leftmost = F.filter(cells, lambda c, i: c["raw_name"].rlike(RATE_NAME) & (F.array_position("row.names", c["raw_name"]) == i + 1))
    return rows.where((F.col("nth") == 1) & F.col("player").isNotNull()).select(
        "body_key", "player", "squad", F.filter(leftmost, lambda c: c["value"].isNotNull()).alias("rates")
    )


def form_levels(fetches: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per level of every series of a url, player, squad and rate.

    ``fetches`` holds url, fetch_id, fetched_at and body_key of the fetches that count.
    """

    @F.arrow_udf("array<int>")
    def starts(series: pa.Array) -> pa.Array:
        found = [None if values is None else level_starts(np.array(values, float)) for values in series.to_pylist()]
        return pa.array(found, pa.list_(pa.int32()))

    cells = fetches.join(rates, "body_key").select("url", "player", "squad", "fetched_at", "fetch_id", F.explode("rates").alias("rate"))
    series = cells.groupBy("url", "player", "squad", F.col("rate.raw_name").alias("raw_name")).agg(
        F.array_sort(F.collect_list(F.struct("fetched_at", "fetch_id", F.col("rate.value").alias("value")))).alias("series")
    )
    # Most series are too short to be split: these have one level and are not sent to Python.
    long_ones = F.when(F.size("series") >= 2 * LEAST, F.col("series.value"))
    found = series.withColumn("starts", F.coalesce(starts(long_ones), F.array(F.lit(0))))
    levels = found.select(*SERIES, "series", "starts", F.posexplode("starts").alias("at", "start"))
    stop = F.coalesce(F.get("starts", F.col("at") + 1), F.size("series"))
    level = levels.select(*SERIES, "at", F.slice("series", F.col("start") + 1, stop - F.col("start")).alias("level"))
    total = F.aggregate("level", F.lit(0.0), lambda acc, s: acc + s["value"])
    return level.select(
        *SERIES,
        (F.col("at") + 1).alias("level_no"),
        F.get("level", F.lit(0))["fetch_id"].alias("first_fetch_id"),
        F.get("level", F.lit(0))["fetched_at"].alias("since"),
        F.size("level").cast("long").alias("n_values"),
        (total / F.size("level")).alias("mean_value"),
    )
