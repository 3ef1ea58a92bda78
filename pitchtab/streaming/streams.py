"""Structured Streaming versions of the jobs.

Every stream reads a stored table with its declared schema as a file
stream and handles micro-batches with ``foreachBatch``. A batch writes its
outputs into write-once attempt folders and commits them last
(``progress.BatchLog``); a batch replayed after a failure writes a fresh
attempt, and readers take one committed attempt per batch, so nothing is
counted twice and nothing is deleted.

* Stats extraction is stateless per fetch, so late fetches need no
  watermark: a fetch is extracted whenever it arrives.
* The latest-fetch table is merged per batch into a versioned table keyed
  by url (``LatestFetchTable``); fetch ids already counted are skipped.
* Roster pages can arrive late and change the carried context of later
  pages, so each batch stores its pages (the per-document state) and
  re-parses only the documents it touched; a document's records are those
  of the last committed batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchtab.operators import page_history as H
from pitchtab.operators import roster as R
from pitchtab.plans import stats_job
from pitchtab.sources import tables
from pitchtab.sources.store import is_folder
from pitchtab.streaming.progress import BatchLog, new_attempt


#: Stored bytes that a micro-batch takes, at least one file. Each batch runs a dozen jobs however little it
#: brings, so small files are taken together.
BATCH_BYTES = 256 << 20


def file_stream(spark: SparkSession, base_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stored input table, one file or a folder of part files, read as a stream with its declared schema."""
    stream = spark.readStream.schema(tables.SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    table = f"{base_dir}/{name}.parquet"
    if is_folder(spark, table):
        return stream.parquet(table)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def run_batches(stream: DataFrame, handler, checkpoint: str) -> None:
    """Hand everything available to ``handler(batch, batch_id)``, batch by batch."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- stats extraction ----------------------------------------------------------------------

CELL_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def stats_extract_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Extract labelled cells (and CSV files) of every arriving fetch under ``out_dir``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = BatchLog(batch.sparkSession, out_dir)
        if log.is_committed(batch_id):
            return
        attempt = new_attempt()
        outputs = stats_job.run(batch.sparkSession, batch, log.path("csv", batch_id, attempt))
        if outputs.exported is not None:
            outputs.exported.count()
        outputs.cells.write.mode("errorifexists").parquet(log.path("cells", batch_id, attempt))
        log.commit(batch_id, attempt)

    run_batches(stream, handle, checkpoint)


def stats_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    cells = BatchLog(spark, out_dir).read("cells", CELL_SCHEMA)
    return cells.select(*[f.name for f in CELL_SCHEMA.fields])


# --- latest fetch per url ----------------------------------------------------------------------


def latest_fetch_stream(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Merge each batch's successful fetches into the latest-fetch table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = H.LatestFetchTable(batch.sparkSession, table_dir)
        table.upsert(H.qualifying_fetches(batch), version=batch_id, track_seen=True)

    run_batches(stream, handle, checkpoint)


def latest_fetches(spark: SparkSession, table_dir: str) -> DataFrame:
    return H.LatestFetchTable(spark, table_dir).read()


# --- roster pages ------------------------------------------------------------------------------

RECORDS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("season", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in R.RECORD_FIELDS],
    ]
)
TOUCHED = T.StructType([T.StructField("doc_id", T.StringType())])
COUNTS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def roster_stream(stream: DataFrame, files: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Parse roster pages as they arrive, revising the documents each batch touches.

    Per batch: store its pages, re-parse every touched document from all its
    committed pages plus this batch's, and write that document's records and
    per-category counts; commit last.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = BatchLog(spark, out_dir)
        if log.is_committed(batch_id):
            return
        attempt = new_attempt()
        batch.write.mode("errorifexists").parquet(log.path("pages", batch_id, attempt))
        touched = batch.select("doc_id").distinct()
        stored = log.read("pages", tables.ROSTER_PAGES, up_to=batch_id - 1).drop("batch")
        doc_pages = stored.unionByName(batch.select(*stored.columns)).join(touched, "doc_id", "left_semi")
        written = log.path("records", batch_id, attempt)
        R.roster_records(doc_pages, files).write.mode("errorifexists").parquet(written)
        records = spark.read.schema(RECORDS).parquet(written)
        counts = records.groupBy("doc_id", "season", "category").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("errorifexists").parquet(log.path("counts", batch_id, attempt))
        touched.write.mode("errorifexists").parquet(log.path("touched", batch_id, attempt))
        log.commit(batch_id, attempt)

    run_batches(stream, handle, checkpoint)


def _current(spark: SparkSession, out_dir: str, what: str, schema: T.StructType) -> DataFrame:
    """Rows of ``what`` from the last committed batch that touched each document."""
    log = BatchLog(spark, out_dir)
    last = log.read("touched", TOUCHED).groupBy("doc_id").agg(F.max("batch").alias("batch"))
    return log.read(what, schema).join(last, ["doc_id", "batch"], "left_semi").drop("batch")


def roster_current_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return _current(spark, out_dir, "records", RECORDS)


def roster_running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Player counts per season and category over the current records."""
    counts = _current(spark, out_dir, "counts", COUNTS)
    return counts.groupBy("season", "category").agg(F.sum("n").cast("long").alias("n"))
