"""Shuffle a table uniformly into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from the distribution that
a uniform shuffle of the whole table would give (multivariate hypergeometric). Each partition
then permutes its own rows and deals them out by these counts, and each shard permutes what has
arrived. All shards get the same number of rows, give or take one.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtab.session import cut_lineage

#: Rows of a shard that are permuted together, about.
ROWS_PER_BIN = 4096


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` items drawn from ``good`` + ``bad`` are good, for populations of any size.

    Probabilities are summed twelve standard deviations to either side of the most likely number.
    """
    low, high = max(0, n - bad), min(n, good)
    if low >= high:
        return low
    total = good + bad
    mode = (n + 1) * (good + 1) // (total + 2)
    reach = 12 + int(12 * math.sqrt(n * (good / total) * (bad / total) * ((total - n) / max(total - 1, 1))))
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(n - k[:-1]) - np.log(k[:-1] + 1) - np.log(bad - n + k[:-1] + 1)
    log_p = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(log_p - log_p.max()))
    return int(k[min(np.searchsorted(below, rng.random() * below[-1]), len(k) - 1)])


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        sent, rest = [], sum(room)
        for s in range(shards):
            rest -= room[s]
            sent.append(draw_hypergeometric(rng, room[s], rest, n))
            n -= sent[-1]
        room = [r - x for r, x in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 23) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, no gaps).

    Every arrangement of the rows is equally likely, whatever their values: nulls, repeated rows and
    very long rows are rows like any other. With fewer rows than shards some shards stay empty.
    Columns named ``shard`` or ``slot`` are replaced. The rows are stored once in the shared
    folder, so that a task that runs again finds the same partition in the same order. The driver
    holds one number per input partition and shard.
    """
    spark = df.sparkSession
    own = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    stored = cut_lineage(df.select(own))
    place = F.monotonically_increasing_id()
    numbered = stored.select("*", F.spark_partition_id().alias("__part"), place.alias("__row"))
    counts = sorted((r["__part"], r["n"]) for r in numbered.groupBy("__part").agg(F.count("*").alias("n")).collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    ends = [(part, np.cumsum(sent).tolist()) for (part, _), sent in zip(counts, matrix, strict=True)]
    # One short row per input partition.
    ends = F.broadcast(spark.createDataFrame(ends, "__of int, __ends array<long>"))
    dealt = (
        numbered.sortWithinPartitions(F.xxhash64(F.lit(seed), "__row"), "__row")
        .withColumn("__at", place.bitwiseAND(F.lit((1 << 33) - 1)))
        .join(ends, F.col("__part") == F.col("__of"))
        .select(
            *own,
            "__row",
            F.size(F.filter("__ends", lambda end: end <= F.col("__at"))).alias("shard"),
            F.xxhash64(F.lit(seed + 1), "__row").alias("__key"),
        )
    )
    # In its shard, a row's place is that of its random key: keys are cut into bins of equal width.
    bins = max(1, math.ceil(sum(n for _, n in counts) / shards / ROWS_PER_BIN))
    dealt = dealt.withColumn("__bin", F.pmod("__key", F.lit(bins)))
    before = Window.partitionBy("shard").orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "__bin")
        .agg(F.count("*").alias("n"))
        .select("shard", "__bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    )
    in_bin = Window.partitionBy("shard", "__bin").orderBy("__key", "__row")
    return (
        dealt.withColumn("__nth", F.row_number().over(in_bin))
        .join(starts, ["shard", "__bin"])
        .select(*own, "shard", (F.col("__start") + F.col("__nth") - 1).alias("slot"))
    )
