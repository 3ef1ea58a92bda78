"""All statistics of a player and club in a season, brought together from the archive's topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAYER = ["season", "player", "squad", "born"]
# Words that name the columns which tell players apart.
ROLES = {"player": "player", "squad": "squad", "born": "born"}


def _column_named(word: str) -> Column:
    """Position of the first column whose name contains ``word``, in any case."""
    return (F.array_position(F.transform("header", lambda name: F.lower(name).contains(word)), True) - 1).cast("int")


def player_records(latest_good: DataFrame) -> DataFrame:
    """One record per player, club, birth year and topic: the first in its file.

    Columns: season, player, squad, born, topic, header, fields; header and fields
    lack the three columns that name the player.
    """
    found = latest_good.select("*", *[_column_named(word).alias(f"{role}_at") for role, word in ROLES.items()])
    roles = F.array(*[f"{role}_at" for role in ROLES])
    found = found.select(
        "season",
        "topic",
        "line_no",
        *[F.nullif(F.get("fields", F.col(f"{role}_at")), F.lit("")).alias(role) for role in ROLES],
        *[F.filter(c, lambda _, i: ~F.exists(roles, lambda at: at.eqNullSafe(i))).alias(c) for c in ("header", "fields")],
    )
    first = F.min_by(F.struct("header", "fields"), "line_no").alias("first")
    return found.where(F.col("player").isNotNull()).groupBy(*PLAYER, "topic").agg(first).select(*PLAYER, "topic", "first.*")


def player_seasons(records: DataFrame) -> DataFrame:
    """One row per season, player, club and birth year.

    ``topics`` lists the topics that know the player; ``stats`` their filled fields, by topic and position.
    """
    named = F.zip_with(
        "header", "fields", lambda name, value: F.struct(F.col("topic"), name.alias("column_name"), value.alias("value"))
    )
    filled = F.filter(named, lambda s: s["value"] != "")
    by_topic = F.array_sort(F.collect_list(F.struct("topic", filled.alias("stats"))))
    return (
        records.groupBy(*PLAYER)
        .agg(by_topic.alias("found"))
        .select(*PLAYER, F.col("found.topic").alias("topics"), F.flatten("found.stats").alias("stats"))
    )


def write_wide_tables(records: DataFrame, folder: str) -> None:
    """Write ``folder/season=<season>``: a row per player, a text column ``<topic>.<statistic>`` per file column.

    A name that repeats, whatever its case, gets the number of the repeat. The headers, one per file, pass through the driver.
    """
    headers = records.groupBy("season", "topic").agg(F.any_value("header").alias("header")).collect()
    for season in sorted({h.season for h in headers}):
        topics = {h.topic: h.header for h in headers if h.season == season}
        columns, used = [], {key.lower() for key in PLAYER}
        for number, topic in enumerate(sorted(topics)):
            for at, statistic in enumerate(topics[topic]):
                name, repeat = f"{topic}.{statistic}", 1
                while name.lower() in used:
                    name, repeat = f"{topic}.{statistic}.{repeat}", repeat + 1
                used.add(name.lower())
                columns.append(F.nullif(F.get(f"topic_{number}", F.lit(at)), F.lit("")).alias(name))
        of_topics = [
            F.any_value(F.when(F.col("topic") == topic, F.col("fields")), F.lit(True)).alias(f"topic_{number}")
            for number, topic in enumerate(sorted(topics))
        ]
        wide = records.where(F.col("season") == season).groupBy("player", "squad", "born").agg(*of_topics)
        wide.select("player", "squad", "born", *columns).write.parquet(f"{folder}/season={season}")
