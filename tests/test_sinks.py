"""Round trips through the CSV outputs, checking the raw text."""

import csv
import glob
import io
import os

from pitchtab.operators import roster as R
from pitchtab.plans import roster_job
from pitchtab.sources import sinks, tables


def test_roster_season_output(spark, sf_small, tmp_path):
    out = str(tmp_path / "roster")
    records = roster_job.run_from_tables(spark, sf_small, out, report=False)
    back = spark.read.options(**sinks.CSV_OPTIONS).option("multiLine", "true").schema(
        ",".join(f"{c} string" for c in R.RECORD_FIELDS) + ", season string"
    ).csv(out)
    back = back.fillna("")
    assert sorted(map(tuple, back.select(*R.RECORD_FIELDS, "season").collect())) == sorted(
        map(tuple, records.select(*R.RECORD_FIELDS, "season").collect())
    )


def test_season_overwrite_replaces_only_its_partition(spark, tmp_path):
    out = str(tmp_path / "seasons")
    cols = R.RECORD_FIELDS
    row = lambda team, season: tuple([team] + ["x"] * (len(cols) - 1) + [season])
    schema = ", ".join(f"{c} string" for c in cols) + ", season string"
    sinks.write_partitioned_csv(spark.createDataFrame([row("A", "2024"), row("B", "2025")], schema), out, "season")
    sinks.write_partitioned_csv(spark.createDataFrame([row("C", "2025")], schema), out, "season", replace_partitions=True)
    back = spark.read.options(**sinks.CSV_OPTIONS).csv(out)
    assert sorted((r.team, str(r.season)) for r in back.select("team", "season").collect()) == [("A", "2024"), ("C", "2025")]
