"""Named roster queries over a folder of stored tables.

Each function takes a session and the folder holding the Parquet inputs
(``roster_pages``, ``doc_files``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtab.operators import roster as R
from pitchtab.operators import roster_reports as RR
from pitchtab.operators.roster_history import player_history
from pitchtab.plans import roster_job
from pitchtab.session import cut_lineage, run_dir
from pitchtab.sources import sinks, tables


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.roster_pages(spark, base_dir)


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.doc_files(spark, base_dir)


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player records of all selected roster documents (no output written)."""
    return R.roster_records(_pages(spark, base_dir), _files(spark, base_dir))


# --- page level --------------------------------------------------------------------


def roster_page_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = R.filter_pages(R.unique_pages(_pages(spark, base_dir)))
    return pages.select("doc_id", "page_no", "text")


def team_heading_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = R.filter_pages(R.unique_pages(_pages(spark, base_dir)))
    return pages.select("doc_id", "page_no", R.team_heading(F.col("text")).alias("team"))


def roster_model_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = R.filter_pages(R.unique_pages(_pages(spark, base_dir)))
    return pages.select("doc_id", "page_no", R.roster_model(F.col("text")).alias("roster_model"))


def gam_budget_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = R.filter_pages(R.unique_pages(_pages(spark, base_dir)))
    return pages.select("doc_id", "page_no", R.gam_budget(F.col("text")).alias("gam"))


def page_context_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    _, club = R.context_pages(_pages(spark, base_dir))
    return club.select("doc_id", "page_no", "team", "roster_model", "gam")


def team_context_table(spark: SparkSession, base_dir: str) -> DataFrame:
    _, club = R.context_pages(_pages(spark, base_dir))
    return RR.team_context_table(club)


def roster_unassigned_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.unassigned_pages(_pages(spark, base_dir))


# --- tables and rows ------------------------------------------------------------------


def _club_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    _, club = R.context_pages(pages)
    return R.explode_tables(club, pages)


def roster_table_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    return _club_tables(spark, base_dir).select(
        "doc_id", "page_no", F.col("table_idx").cast("int").alias("table_idx"), F.col("n_rows").cast("int")
    )


def _roster_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.detect_header(_club_tables(spark, base_dir)).where(F.col("reject").isNull())


def roster_header_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    return _roster_tables(spark, base_dir).select(
        "doc_id", "page_no", F.col("table_idx").cast("int").alias("table_idx"),
        F.col("start_row").cast("int"), "headers",
    )


def roster_rejected_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.rejected_tables(_club_tables(spark, base_dir))


def _roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.resolve_roles(_roster_tables(spark, base_dir))


def roster_column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _roles(spark, base_dir).select(
        "doc_id", "page_no", F.col("table_idx").cast("int").alias("table_idx"),
        "name_idx", "designation_idx", "status_idx", "contract_idx", "option_idx",
    )


def _row_cols() -> list:
    return ["doc_id", "page_no", F.col("table_idx").cast("int").alias("table_idx"),
            F.col("row_idx").cast("int").alias("row_idx")]


def roster_row_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.explode_rows(_roles(spark, base_dir)).select(*_row_cols(), "cells", "name")


def section_row_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = R.drop_section_rows(R.explode_rows(_roles(spark, base_dir)))
    return rows.select(*_row_cols(), "cells", "name")


def _fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.extract_fields(R.drop_section_rows(R.explode_rows(_roles(spark, base_dir))))


def roster_field_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fields(spark, base_dir).select(
        *_row_cols(), "name", "roster_designation", "current_status", "contract_thru", "option_years"
    )


def roster_category_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.classify(_fields(spark, base_dir)).select(*_row_cols(), "roster_designation", "category")


# --- documents -----------------------------------------------------------------------


def roster_file_glob(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.select_documents(_files(spark, base_dir))


def roster_season_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.assign_season(R.select_documents(_files(spark, base_dir)))


def roster_profile_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole roster job; writes its CSV output under a fresh run folder."""
    return roster_job.run_from_tables(spark, base_dir, run_dir(spark, "roster"))


def roster_empty_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    pages, files = _pages(spark, base_dir), _files(spark, base_dir)
    docs = R.select_documents(files)
    return RR.empty_documents(docs, pages, R.roster_records(pages, files))


def roster_season_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season, keep only the newest document's records.

    The document modified last arrives after all others and replaces only its season's partition."""
    files = _files(spark, base_dir)
    recs = cut_lineage(R.roster_records(_pages(spark, base_dir), files))
    docs = R.select_documents(files)
    out = run_dir(spark, "roster-latest")
    newest = F.lit(docs.agg(F.max("modified_at")).first()[0])
    earlier = RR.latest_per_season(recs, docs.where(F.col("modified_at") < newest))
    sinks.write_partitioned_csv(roster_job.season_output(earlier), out, "season", replace_partitions=True)
    winners = RR.latest_per_season(recs, docs)
    arrived = winners.join(docs.where(F.col("modified_at") == newest).select("doc_id"), "doc_id", "left_semi")
    sinks.write_partitioned_csv(roster_job.season_output(arrived), out, "season", replace_partitions=True)
    return winners.select(
        "season", "doc_id", "page_no", "table_idx", "row_idx",
        *[c for c in R.RECORD_FIELDS],
    )


def roster_player_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each player's designation, status and contract held."""
    files = _files(spark, base_dir)
    recs = cut_lineage(R.roster_records(_pages(spark, base_dir), files))
    return player_history(recs, R.select_documents(files))


# --- summaries ------------------------------------------------------------------------


def roster_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.totals(records(spark, base_dir))


def roster_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.category_counts(records(spark, base_dir))


def roster_status_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.status_top_k(records(spark, base_dir), 10)


def roster_team_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.team_top_k(records(spark, base_dir), 10)


def roster_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.preview(records(spark, base_dir), 10)


def roster_doc_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.doc_report(records(spark, base_dir))


def roster_category_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.category_by_team(records(spark, base_dir))


def roster_season_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.season_totals(records(spark, base_dir))


def roster_unclassified_designations(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.unclassified_designations(records(spark, base_dir))


def roster_duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.duplicate_records(records(spark, base_dir))


def roster_season_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.season_changes(records(spark, base_dir))


def roster_player_count_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return RR.player_count_approx(records(spark, base_dir))


def roster_budget_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget and roster model per club across all selected roster documents, newest first."""
    pages, files = _pages(spark, base_dir), _files(spark, base_dir)
    docs = R.select_documents(files)
    seasons = R.assign_season(docs).select("doc_id", "season")
    selected = pages.join(docs.select("doc_id"), "doc_id", "left_semi")
    _, club = R.context_pages(selected)
    return RR.budget_history(club, docs.join(seasons, "doc_id"))


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

ROSTER_FILE_GLOB_SQL = r"""
SELECT path AS doc_id, folder, file_name, modified_at
FROM doc_files
WHERE regexp_full_match(file_name, '[^/]*Roster Profile[^/]*\.pdf')
"""

ROSTER_SEASON_ASSIGN_SQL = r"""
SELECT path AS doc_id, file_name,
       CASE WHEN contains(file_name, '2025') THEN '2025' ELSE '2024' END AS season
FROM doc_files
WHERE regexp_full_match(file_name, '[^/]*Roster Profile[^/]*\.pdf')
"""

ROSTER_PAGE_FILTER_SQL = r"""
SELECT DISTINCT doc_id, page_no, text
FROM roster_pages
WHERE page_no > 3 AND text IS NOT NULL AND text <> ''
"""

REFERENCE_SQL = {
    "roster_file_glob": ROSTER_FILE_GLOB_SQL,
    "roster_season_assign": ROSTER_SEASON_ASSIGN_SQL,
    "roster_page_filter": ROSTER_PAGE_FILTER_SQL,
}
