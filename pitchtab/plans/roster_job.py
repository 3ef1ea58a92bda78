"""The roster job: select documents, parse their pages, write records by season.

Steps, as a data team runs them:

1. select roster documents from the intake file listing by name pattern;
2. read their decoded pages with the declared schema;
3. carry club, model and budget across pages and read classified player
   records from the roster tables;
4. write the nine record fields as CSV, one folder per season, keeping the
   records of every document;
5. warn about selected documents that yield no records;
6. report clubs, players and players per category for each document.

The records are materialised once (to the shared checkpoint folder) because
the sink, the warning and the report all read them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pitchtab.operators import roster as R
from pitchtab.operators import roster_reports as RR
from pitchtab.session import cut_lineage
from pitchtab.sources import sinks, tables

log = logging.getLogger(__name__)


def season_output(records: DataFrame) -> DataFrame:
    """The columns written per season: the nine fields, then the partition column."""
    return records.select(*R.RECORD_FIELDS, "season")


def run(
    spark: SparkSession,
    pages: DataFrame,
    files: DataFrame,
    out_dir: str | None,
    glob: str = R.ROSTER_GLOB,
    report: bool = True,
    echo=print,
) -> DataFrame:
    """Run the roster job and return its records (materialised).

    With ``report``, documents without records are warned about and the
    per-document summary is printed through ``echo``, one line per document,
    streamed from the cluster partition by partition.
    """
    docs = R.assign_season(R.select_documents(files, glob))
    records = cut_lineage(R.roster_records(pages, files, glob))
    if out_dir is not None:
        sinks.write_partitioned_csv(season_output(records), out_dir, "season")
    if report:
        for row in RR.empty_documents(docs, pages, records).toLocalIterator():
            log.warning(
                "roster document %s yielded no player records (%d pages, %d club pages)",
                row.doc_id, row.n_pages, row.n_team_pages,
            )
        for row in RR.doc_report(records).orderBy("doc_id").toLocalIterator():
            echo(
                f"{row.doc_id}: {row.n_teams} clubs, {row.n_players} players "
                f"(Designated Player {row.n_designated}, U22 Initiative {row.n_u22}, TAM Player {row.n_tam}, "
                f"Homegrown {row.n_homegrown}, Generation Adidas {row.n_generation_adidas}, Standard {row.n_standard})"
            )
    return records


def run_from_tables(spark: SparkSession, base_dir: str, out_dir: str | None, report: bool = True) -> DataFrame:
    return run(
        spark,
        tables.roster_pages(spark, base_dir),
        tables.doc_files(spark, base_dir),
        out_dir,
        report=report,
    )
