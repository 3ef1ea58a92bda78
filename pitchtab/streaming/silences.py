"""Watch over the crawler: urls that went without a good fetch for too long.

A silence runs from a good fetch, or from a url's first fetch, to its next good one. Fetches may arrive in any order, so
a late one can shorten, split or cancel a silence that was already reported. Each batch therefore stores its
fetches without their pages, works out the silences of the urls it touched anew, and readers take each url's latest
state. Every url has one open silence, kept however short it is: it becomes an alert as soon as the newest fetch
of any url shows that its time is up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchtab.streaming.progress import BatchLog, new_attempt

LONGEST_DAYS = 30
#: Stored fetches are split by url into so many folders; a batch reads those that it touches.
PARTS = 64

_FETCHES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("good", T.BooleanType()),
        T.StructField("part", T.IntegerType()),
    ]
)
_SILENCES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("silent_since", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("n_failed", T.LongType()),
        T.StructField("newest", T.TimestampNTZType()),
    ]
)


def narrow(pages: DataFrame) -> DataFrame:
    """Fetches without their pages, each with whether it was good and the part its url belongs to."""
    good = (F.col("status_code") == 200) & F.coalesce(F.col("html") != "", F.lit(False))
    return pages.select("url", "fetch_id", "fetched_at", good.alias("good"), F.pmod(F.hash("url"), F.lit(PARTS)).alias("part"))


def _longer(end, days: int):
    return F.col("silent_since") + F.make_dt_interval(F.lit(days)) < end


def silences(fetches: DataFrame, days: int = LONGEST_DAYS) -> DataFrame:
    """Each url's silences of more than ``days`` days, and its open one: url, silent_since, ended_at, n_failed.

    ``days`` must be at least 1, as only the first and last good fetch of a day are compared: a much-fetched
    url is reduced to a row per day before anything is sorted.
    """
    per_day = fetches.groupBy("url", F.to_date("fetched_at").alias("day")).agg(
        F.min("fetched_at").alias("first"),
        F.min(F.when(F.col("good"), F.col("fetched_at"))).alias("first_good"),
        F.max(F.when(F.col("good"), F.col("fetched_at"))).alias("last_good"),
    )
    in_time = Window.partitionBy("url").orderBy("day")
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    closed = per_day.select(
        "url", F.coalesce(F.max("last_good").over(before), F.min("first").over(in_time)).alias("silent_since"), F.col("first_good").alias("ended_at")
    ).where(_longer(F.col("ended_at"), days))
    still_open = per_day.groupBy("url").agg(F.coalesce(F.max("last_good"), F.min("first")).alias("silent_since"))
    found = closed.unionByName(still_open.withColumn("ended_at", F.lit(None).cast("timestamp_ntz")))
    # Long silences are few per url, so that each failed fetch meets a short list of them.
    of_url = found.groupBy("url").agg(F.collect_list(F.struct("silent_since", "ended_at")).alias("found"))
    inside = F.filter(
        "found",
        lambda s: (s["silent_since"] <= F.col("fetched_at")) & (s["ended_at"].isNull() | (s["ended_at"] >= F.col("fetched_at"))),
    )
    failed = fetches.where(~F.col("good")).select("url", "fetched_at").join(of_url, "url")
    counts = failed.select("url", F.explode(inside).alias("s")).groupBy("url", "s.silent_since").agg(F.count("*").alias("n_failed"))
    return found.join(counts, ["url", "silent_since"], "left").select(
        "url", "silent_since", "ended_at", F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed")
    )


class SilenceWatch:
    """Stored fetches and silences of a stream of page fetches."""

    def __init__(self, spark: SparkSession, root: str, days: int = LONGEST_DAYS):
        self.spark = spark
        self.days = days
        self.log = BatchLog(spark, root)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of fetches; one that is already committed is skipped."""
        if self.log.is_committed(batch_id):
            return
        attempt = new_attempt()
        path = self.log.path("fetches", batch_id, attempt)
        # One file a part, not one for each part and task.
        narrow(batch).repartition("part").write.partitionBy("part").mode("errorifexists").parquet(path)
        schema = T.StructType(_FETCHES.fields)
        new = self.spark.read.schema(schema).parquet(path)
        parts = [row["part"] for row in new.select("part").distinct().collect()]
        stored = self.log.read("fetches", _FETCHES, up_to=batch_id - 1).drop("batch").where(F.col("part").isin(parts))
        touched = new.select("url").distinct()
        known = stored.join(touched, "url", "left_semi").unionByName(new).dropDuplicates(["url", "fetch_id"])
        newest = F.lit(new.agg(F.max("fetched_at")).first()[0]).cast("timestamp_ntz")
        found = silences(known, self.days).withColumn("newest", newest)
        found.write.mode("errorifexists").parquet(self.log.path("silences", batch_id, attempt))
        self.log.commit(batch_id, attempt)

    def alerts(self) -> DataFrame:
        """Silences of more than ``days`` days as of the newest fetch: url, silent_since, ended_at (null if open), n_failed."""
        known = self.log.read("silences", _SILENCES)
        newest = F.lit(known.agg(F.max("newest")).first()[0]).cast("timestamp_ntz")
        latest = known.groupBy("url").agg(F.max("batch").alias("batch"))
        current = known.join(latest, ["url", "batch"], "left_semi")
        return current.where(_longer(F.coalesce("ended_at", newest), self.days)).select("url", "silent_since", "ended_at", "n_failed")
