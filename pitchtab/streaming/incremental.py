"""Incremental runs: process only what is new since the last committed run.

Both jobs keep a ``BatchLog`` of the keys they finished (documents for the
roster job, fetches for the stats job). A run computes the new keys with an
anti join against the log, writes their output into a fresh attempt folder
of a new batch, and commits the keys last. Re-running after a stop redoes
only the uncommitted batch; delivering the same input again finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchtab.operators import roster as R
from pitchtab.plans import stats_job
from pitchtab.session import cut_lineage
from pitchtab.streaming.progress import BatchLog, new_attempt

ROSTER_OUTPUT = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("season", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in R.RECORD_FIELDS],
    ]
)


class RosterIngest:
    """Roster job over growing deliveries of whole documents.

    Records go to ``<root>/records/batch=<n>/attempt=<id>/season=<s>/``
    (Parquet); the commit marker lists the documents the batch covered.
    """

    def __init__(self, spark: SparkSession, root: str, glob: str = R.ROSTER_GLOB):
        self.spark = spark
        self.glob = glob
        self.log = BatchLog(spark, root, "doc_id", T.StringType())

    def run(self, pages: DataFrame, files: DataFrame) -> int | None:
        """Process the documents of this delivery not yet done; returns the batch number."""
        docs = R.select_documents(files, self.glob).select("doc_id")
        delivered = docs.join(pages.select("doc_id").distinct(), "doc_id", "left_semi")
        new = cut_lineage(self.log.new_keys(delivered))
        if new.isEmpty():
            return None
        batch, attempt = self.log.next_batch(), new_attempt()
        records = R.roster_records(pages.join(new, "doc_id", "left_semi"), files, self.glob)
        records.write.mode("errorifexists").partitionBy("season").parquet(self.log.path("records", batch, attempt))
        self.log.commit(batch, attempt, new)
        return batch

    def output(self) -> DataFrame:
        """Accumulated records of all committed batches."""
        out = self.log.read("records", ROSTER_OUTPUT)
        return out.select("doc_id", "page_no", "table_idx", "row_idx", "season", *R.RECORD_FIELDS)


CELLS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


class StatsIngest:
    """Stats job over fetches as they accumulate, each fetch processed once.

    Cells go to ``<root>/cells/batch=<n>/attempt=<id>/`` and CSV files to a folder
    of the same name under ``csv``, so a stopped run never leaves a file twice; the commit
    marker lists the fetches the batch covered.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = BatchLog(spark, root, "fetch_id", T.LongType())

    def run(self, pages: DataFrame) -> int | None:
        fresh = cut_lineage(self.log.new_keys(pages.select("fetch_id")))
        if fresh.isEmpty():
            return None
        batch, attempt = self.log.next_batch(), new_attempt()
        # Only the narrow side of the join is held in memory; whole pages are neither sorted nor, without repeats, grouped.
        batch_pages = pages.join(fresh.hint("shuffle_hash"), "fetch_id", "left_semi")
        if batch_pages.select("fetch_id").count() > fresh.where("fetch_id IS NOT NULL").count():
            batch_pages = batch_pages.dropDuplicates(["fetch_id"])
        outputs = stats_job.run(self.spark, batch_pages, self.log.path("csv", batch, attempt))
        if outputs.exported is not None:
            outputs.exported.count()
        outputs.cells.write.mode("errorifexists").parquet(self.log.path("cells", batch, attempt))
        self.log.commit(batch, attempt, fresh)
        return batch

    def output(self) -> DataFrame:
        return self.log.read("cells", CELLS).select(*[f.name for f in CELLS.fields])
