"""Incremental and streaming runs end where one batch run ends."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pitchtab.operators import roster as R
from pitchtab.sources import tables
from pitchtab.streaming import streams
from pitchtab.streaming.incremental import RosterIngest
from tests.compare import normalized


def _records(spark, base):
    return R.roster_records(tables.roster_pages(spark, base), tables.doc_files(spark, base))


def test_roster_ingest_resumes_and_ignores_repeats(spark, sf_odd, tmp_path):
    pages, files = tables.roster_pages(spark, sf_odd), tables.doc_files(spark, sf_odd)
    root = str(tmp_path / "ingest")
    docs = [r.doc_id for r in R.select_documents(files).collect()]
    first = pages.where(F.col("doc_id") == docs[0])
    assert RosterIngest(spark, root).run(first, files) == 0
    RosterIngest(spark, root).run(pages, files)
    again = RosterIngest(spark, root)
    assert again.run(pages, files) is None
    want = _records(spark, sf_odd)
    assert normalized(again.output().collect()) == normalized(want.collect())


def test_roster_ingest_uncommitted_batch_is_redone(spark, sf_small, tmp_path):
    pages, files = tables.roster_pages(spark, sf_small), tables.doc_files(spark, sf_small)
    root = str(tmp_path / "ingest")
    job = RosterIngest(spark, root)
    # An attempt of batch 0 was written but never committed (the run stopped).
    R.roster_records(pages, files).write.partitionBy("season").parquet(job.log.path("records", 0, "stopped"))
    assert job.output().count() == 0
    assert job.run(pages, files) == 0
    assert normalized(job.output().collect()) == normalized(_records(spark, sf_small).collect())


def test_roster_stream_with_late_pages(spark, sf_small, tmp_path):
    src = pq.read_table(os.path.join(sf_small, "roster_pages.parquet"))
    rows = src.to_pylist()
    # Pages arrive newest first, in several files, so context pages come late.
    rows.sort(key=lambda r: -r["page_no"])
    folder = tmp_path / "incoming"
    folder.mkdir()
    for i in range(4):
        pq.write_table(src.from_pylist(rows[i::4], schema=src.schema), folder / f"b{i}.parquet")
    stream = (
        spark.readStream.schema(tables.ROSTER_PAGES).option("maxFilesPerTrigger", 1).parquet(str(folder))
    )
    files = tables.doc_files(spark, sf_small)
    out = str(tmp_path / "out")
    streams.roster_stream(stream, files, out, str(tmp_path / "ck"))
    got = streams.roster_current_records(spark, out)
    want = _records(spark, sf_small)
    assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())
    counts = streams.roster_running_counts(spark, out)
    want_counts = want.groupBy("season", "category").count()
    assert normalized(counts.collect()) == normalized(want_counts.collect())
