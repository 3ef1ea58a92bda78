"""Named archive queries over a folder of stored tables.

Each function takes a session and the folder holding ``archive_files``
(and, for the roster links, ``roster_pages`` and ``doc_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtab.operators import archive as A
from pitchtab.operators import player_seasons as PS
from pitchtab.operators.column_match import match_columns
from pitchtab.operators.column_rules import column_rules
from pitchtab.operators.player_match import resolve_players
from pitchtab.operators.squad_rank import playing_times, rank_squads
from pitchtab.plans import roster_queries
from pitchtab.session import cut_lineage, run_dir
from pitchtab.sources import tables


def _named(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.archive_files(tables.archive_files(spark, base_dir))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.records(_named(spark, base_dir))


def stats_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _records(spark, base_dir)
    return A.long_table(recs)


def archive_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _records(spark, base_dir)
    return A.bad_lines(recs)


def archive_typed_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _records(spark, base_dir)
    return A.typed_cells(A.good_records(recs)).select(
        "path", "line_no", "col_idx", "column_name", "value_double"
    )


def archive_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.latest_versions(_named(spark, base_dir))


def _latest_good(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """Good records of the latest files, of one ``topic`` if given."""
    named = _named(spark, base_dir)
    if topic is not None:
        named = named.where(F.col("topic") == topic)
    return A.good_records(A.records(A.only_latest(named)))


def archive_multi_club_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.multi_club_players(_latest_good(spark, base_dir))


def archive_squad_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.squad_counts(_latest_good(spark, base_dir))


def archive_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.numeric_profile(_latest_good(spark, base_dir))


def player_season_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic's statistics of a season in one row per player and club.

    Also writes one wide table per season, with a column per topic and statistic, under a fresh run folder."""
    out_dir = run_dir(spark, "player-seasons")
    PS.player_records(_latest_good(spark, base_dir)).write.parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    PS.write_wide_tables(records, f"{out_dir}/wide")
    return PS.player_seasons(records)


def archive_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that determine others or add up to them in each latest file, with the lines that break the rule."""
    return column_rules(_latest_good(spark, base_dir))


def archive_column_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's columns beside those of the topic's next season, by name or by their values."""
    latest = A.only_latest(_named(spark, base_dir))
    return match_columns(A.headers(latest), A.long_table(A.good_records(A.records(latest))))


def squad_talent_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clubs ranked by the later playing time of players who left them."""
    return rank_squads(cut_lineage(playing_times(PS.player_records(_latest_good(spark, base_dir)))))


def archive_minutes_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.minutes_leaders(_latest_good(spark, base_dir))


def archive_player_count_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _records(spark, base_dir)
    return A.player_count_approx(A.good_records(recs))


def archive_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _records(spark, base_dir)
    return A.value_quantiles(A.typed_cells(A.good_records(recs)))


def _matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster records with their same-season standard-archive matches."""
    records = roster_queries.records(spark, base_dir)
    by_player = A.standard_by_player(_latest_good(spark, base_dir, "Standard"))
    return records.join(by_player, ["season", "name"], "left")


def roster_stats_match(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _matched(spark, base_dir)
    return m.select(
        "doc_id", "page_no", "table_idx", "row_idx", "season", "name",
        F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
        F.coalesce("squads", F.array().cast("array<string>")).alias("squads"),
    )


def roster_player_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each roster record's player in the archive, found by club and by nearly equal name."""
    records = cut_lineage(roster_queries.records(spark, base_dir)).select(
        "doc_id", "page_no", "table_idx", "row_idx", "season", "team", "name"
    )
    return resolve_players(records, A.with_roles(_latest_good(spark, base_dir)))


def category_playing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _matched(spark, base_dir)
    return m.groupBy("season", "category").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.coalesce("n_matches", F.lit(0)) > 0).alias("n_matched"),
        F.coalesce(F.sum("sum_90s"), F.lit(0.0)).alias("total_90s"),
    )


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

ARCHIVE_LATEST_VERSION_SQL = r"""
WITH f AS (
    SELECT CAST(regexp_extract(file_name, '^([0-9]{4})_(.+)\.csv$', 1) AS INTEGER) AS season,
           regexp_extract(file_name, '^([0-9]{4})_(.+)\.csv$', 2) AS topic,
           path, saved_at
    FROM archive_files
    WHERE regexp_full_match(file_name, '[0-9]{4}_.+\.csv')
), r AS (
    SELECT *,
           row_number() OVER (PARTITION BY season, topic ORDER BY saved_at DESC, path DESC) AS rn,
           count(*) OVER (PARTITION BY season, topic) AS n
    FROM f
)
SELECT season, topic, path, saved_at, CAST(n AS BIGINT) AS n_versions FROM r WHERE rn = 1
"""

REFERENCE_SQL = {"archive_latest_version": ARCHIVE_LATEST_VERSION_SQL}
