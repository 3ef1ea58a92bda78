"""Archive files stored in a folder read the same as the stored archive table."""

import os

import pyarrow.parquet as pq

from pitchtab.operators import archive as A
from pitchtab.sources.archive_folder import read_archive_folder
from tests.compare import normalized


def test_folder_reads_like_table(spark, sf_small, tmp_path):
    rows = pq.read_table(os.path.join(sf_small, "archive_files.parquet")).to_pylist()
    for i, r in enumerate(rows):
        d = tmp_path / f"s{i}"
        d.mkdir()
        (d / r["file_name"]).write_bytes(r["content"].encode("utf-8"))
    (tmp_path / "s0" / "notes.txt").write_text("not an archive file")
    folder = read_archive_folder(spark, str(tmp_path / "s*"))
    assert folder.count() == len(rows)
    got = A.long_table(A.records(A.archive_files(folder))).drop("path")
    want = A.long_table(A.records(A.archive_files(spark.read.parquet(os.path.join(sf_small, "archive_files.parquet"))))).drop("path")
    assert normalized(got.collect()) == normalized(want.collect())
