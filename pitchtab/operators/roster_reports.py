"""Summaries and quarantine lists over roster records and pages.

All counts are plain ``groupBy`` aggregations, so Spark combines partial
counts map-side before the shuffle; a hot document or club only ever sends
one partial row per task. Rankings are computed on the aggregated rows,
never on the records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtab.operators import roster as R

# Output column per category in the per-document report, in report order.
REPORT_CATEGORIES = [
    ("n_designated", "Designated Player"),
    ("n_u22", "U22 Initiative"),
    ("n_tam", "TAM Player"),
    ("n_homegrown", "Homegrown"),
    ("n_generation_adidas", "Generation Adidas"),
    ("n_standard", "Standard"),
]


def _ranked(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Rank values within a group by count descending, then value ascending."""
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(value).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def totals(records: DataFrame) -> DataFrame:
    """Distinct clubs and record count per document."""
    return records.groupBy("doc_id").agg(
        F.count_distinct("team").alias("n_teams"), F.count(F.lit(1)).alias("n_players")
    )


def category_counts(records: DataFrame) -> DataFrame:
    """Records per category per document, ranked largest first."""
    counts = records.groupBy("doc_id", "category").agg(F.count(F.lit(1)).alias("n"))
    return _ranked(counts, "doc_id", "category")


def status_top_k(records: DataFrame, k: int = 10) -> DataFrame:
    """Top-k statuses per document; the blank status is dropped after ranking."""
    counts = records.groupBy("doc_id", "current_status").agg(F.count(F.lit(1)).alias("n"))
    ranked = _ranked(counts, "doc_id", "current_status")
    return ranked.where((F.col("rank") <= k) & (F.col("current_status") != ""))


def team_top_k(records: DataFrame, k: int = 10) -> DataFrame:
    """The k clubs with most records per document."""
    counts = records.groupBy("doc_id", "team").agg(F.count(F.lit(1)).alias("n"))
    return _ranked(counts, "doc_id", "team").where(F.col("rank") <= k)


def preview(records: DataFrame, n: int = 10) -> DataFrame:
    """First n records of each document in source order."""
    w = Window.partitionBy("doc_id").orderBy("page_no", "table_idx", "row_idx")
    return (
        records.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("doc_id", "rank", "team", "name", "category", "contract_thru")
    )


def doc_report(records: DataFrame) -> DataFrame:
    """Clubs, players and players per category for each document with records."""
    return records.groupBy("doc_id").agg(
        F.count_distinct("team").alias("n_teams"),
        F.count(F.lit(1)).alias("n_players"),
        *[F.count_if(F.col("category") == label).alias(col) for col, label in REPORT_CATEGORIES],
    )


def category_by_team(records: DataFrame) -> DataFrame:
    return records.groupBy("season", "team", "category").agg(F.count(F.lit(1)).alias("n"))


def season_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("season").agg(
        F.count_distinct("doc_id").alias("n_docs"),
        F.count_distinct("team").alias("n_teams"),
        F.count(F.lit(1)).alias("n_players"),
    )


def unclassified_designations(records: DataFrame) -> DataFrame:
    """Designations no category rule matched, for rule maintenance."""
    return (
        records.where((F.col("category") == R.DEFAULT_CATEGORY) & (F.col("roster_designation") != ""))
        .groupBy("season", "roster_designation")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """Players listed more than once for one club in one document."""
    others = [c for c in R.RECORD_FIELDS if c not in ("team", "name")]
    return (
        records.groupBy("doc_id", "team", "name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.struct(*others)).alias("n_distinct"),
        )
        .where(F.col("n") > 1)
    )


def season_changes(records: DataFrame, seasons: tuple[str, str] = ("2024", "2025")) -> DataFrame:
    """(team, name) pairs present in exactly one of two seasons."""
    per_pair = (
        records.where(F.col("season").isin(*seasons))
        .groupBy("team", "name")
        .agg(F.min("season").alias("first"), F.max("season").alias("last"))
    )
    return per_pair.where(F.col("first") == F.col("last")).select(
        "team", "name", F.col("first").alias("season")
    )


def player_count_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (team, name) pairs per season (HyperLogLog++)."""
    return records.groupBy("season").agg(
        F.approx_count_distinct(F.struct("team", "name"), rsd).alias("n_players_approx")
    )


def team_context_table(club: DataFrame) -> DataFrame:
    """Each club section of a document with the model and budget in force."""
    return (
        club.select(
            "doc_id",
            "team",
            F.coalesce("roster_model", F.lit("")).alias("roster_model"),
            F.coalesce("gam", F.lit("")).alias("gam"),
            "page_no",
        )
        .groupBy("doc_id", "team", "roster_model", "gam")
        .agg(F.min("page_no").alias("first_page"), F.count(F.lit(1)).alias("n_pages"))
    )


def rejected_tables(tables: DataFrame) -> DataFrame:
    """Club-page tables that were not read as roster tables, with the reason."""
    return R.detect_header(tables).where(F.col("reject").isNotNull()).select(
        "doc_id", "page_no", F.col("table_idx").cast("int").alias("table_idx"), "n_rows",
        F.col("reject").alias("reason"),
    )


def unassigned_pages(pages: DataFrame) -> DataFrame:
    """Filtered pages dropped for lack of a club that still hold a real table."""
    carried, _ = R.context_pages(pages)
    dropped = carried.where(F.col("team").isNull() | (F.col("team") == ""))
    tables = R.unique_pages(pages).select(
        "doc_id",
        "page_no",
        F.size(F.filter(F.coalesce("tables", F.array()), lambda t: F.size(t) >= 2)).alias("n_tables"),
    )
    return (
        dropped.join(tables, ["doc_id", "page_no"], "inner")
        .where(F.col("n_tables") > 0)
        .select("doc_id", "page_no", F.col("n_tables").cast("int"), F.col("team").alias("carried_team"))
    )


def empty_documents(docs: DataFrame, pages: DataFrame, records: DataFrame) -> DataFrame:
    """Selected documents that yield no records, with page counts for triage.

    The documents without records are found first (an anti join), so the
    page counts and the context fill run only over their pages.
    """
    with_records = records.select("doc_id").distinct()
    empty = docs.select("doc_id", "file_name").join(with_records, "doc_id", "left_anti")
    selected = pages.join(empty.select("doc_id"), "doc_id", "left_semi")
    n_pages = selected.groupBy("doc_id").agg(F.count_distinct("page_no").alias("n_pages"))
    _, club = R.context_pages(selected)
    n_team = club.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_team_pages"))
    return (
        empty.join(n_pages, "doc_id", "left")
        .join(n_team, "doc_id", "left")
        .select(
            "doc_id",
            "file_name",
            F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
            F.coalesce("n_team_pages", F.lit(0)).cast("long").alias("n_team_pages"),
        )
    )


def latest_per_season(records: DataFrame, docs: DataFrame) -> DataFrame:
    """Records of each season's most recently modified document with records.

    Ties on ``modified_at`` go to the greater ``doc_id``. The winner is found
    by aggregating one row per document, so records are never sorted.
    """
    with_records = records.select("doc_id", "season").distinct()
    candidates = with_records.join(docs.select("doc_id", "modified_at"), "doc_id", "inner")
    winners = candidates.groupBy("season").agg(
        F.max(F.struct("modified_at", "doc_id")).getField("doc_id").alias("doc_id")
    )
    return records.join(winners, ["season", "doc_id"], "left_semi")


def budget_history(club: DataFrame, docs: DataFrame) -> DataFrame:
    """Budget and roster model in force for each club in each document, newest document first.

    ``club`` holds the club pages of page_context_fill; ``docs`` the selected
    documents with season and modified_at. The values are those in force on
    the club's first page of the document; ``doc_rank`` is 1 for the most
    recently modified document of that season and club.
    """
    first = club.groupBy("doc_id", "team").agg(
        F.min_by(F.struct("roster_model", "gam"), F.col("page_no")).alias("ctx"),
        F.min("page_no").alias("first_page"),
    )
    per_doc = first.join(docs.select("doc_id", "season", "modified_at"), "doc_id", "inner")
    w = Window.partitionBy("season", "team").orderBy(F.col("modified_at").desc(), F.col("doc_id").desc())
    return per_doc.select(
        "season",
        "team",
        "doc_id",
        "modified_at",
        "first_page",
        F.coalesce(F.col("ctx.roster_model"), F.lit("")).alias("roster_model"),
        F.coalesce(F.col("ctx.gam"), F.lit("")).alias("gam"),
        F.row_number().over(w).cast("int").alias("doc_rank"),
    )
