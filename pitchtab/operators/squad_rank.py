"""Clubs ranked by what their former players went on to do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtab.operators.archive import as_number
from pitchtab.operators.player_seasons import PLAYER
from pitchtab.session import cut_lineage

#: Columns of playing time in full matches, with or without their position in front.
NINETIES = r"^([0-9]+_)?90s\z"
#: Share of its score that a club passes on.
PASSED_ON = 0.85
#: Ranking stops once no score can change by more than this.
PRECISION = 1e-11
_STEPS = 4


def playing_times(records: DataFrame) -> DataFrame:
    """Matches played per season, player, club and birth year; 0 where none is known."""
    cells = F.filter(F.arrays_zip("header", "fields"), lambda c: c["header"].rlike(NINETIES))
    most = F.array_max(F.transform(cells, lambda c: as_number(c["fields"])))
    return (
        records.where(F.col("squad").isNotNull())
        .groupBy(*PLAYER)
        .agg(F.greatest(F.coalesce(F.max(most), F.lit(0.0)), F.lit(0.0)).alias("played"))
    )


def later_credit(played: DataFrame) -> DataFrame:
    """What each club (``owing``) owes another (``owed``) for players who had been there in an earlier season."""
    earlier, later = played.alias("earlier"), played.alias("later")
    same_player = (F.col("earlier.player") == F.col("later.player")) & F.col("earlier.born").eqNullSafe(F.col("later.born"))
    moved = (F.col("earlier.season") < F.col("later.season")) & (F.col("earlier.squad") != F.col("later.squad"))
    return (
        earlier.join(later, same_player & moved)
        .groupBy(F.col("later.squad").alias("owing"), F.col("earlier.squad").alias("owed"))
        .agg(F.sum("later.played").alias("credit"))
        .where("credit > 0")
    )


def rank_squads(played: DataFrame) -> DataFrame:
    """One row per club: squad, later_90s, score, rank.

    A club passes most of its score on to the clubs it owes, in proportion; the rest, and all that
    clubs without debts pass on, goes to every club alike. What goes to all alike only scales the
    scores, so they are found with 1 in its place and divided by their sum at the end. Each step is
    one join and one sum over pairs of clubs, repeated until the scores stand still.
    """
    squads = cut_lineage(played.select("squad").distinct())
    credit = cut_lineage(later_credit(played))
    owes = credit.groupBy("owing").agg(F.sum("credit").alias("owes"))
    shares = cut_lineage(credit.join(owes, "owing").select("owing", "owed", (PASSED_ON * F.col("credit") / F.col("owes")).alias("share")))
    scores, change = squads.withColumn("score", F.lit(1.0)), 1.0
    while change > PRECISION:
        before = scores
        for _ in range(_STEPS):
            passed = shares.join(scores, shares["owing"] == scores["squad"]).select(
                F.col("owed").alias("squad"), (F.col("share") * F.col("score")).alias("score")
            )
            scores = passed.unionByName(squads.withColumn("score", F.lit(1.0))).groupBy("squad").agg(F.sum("score").alias("score"))
        scores = cut_lineage(scores)
        moved = F.sum(F.abs(F.col("score") - F.col("old"))) / F.sum("score")
        change = scores.join(before.withColumnRenamed("score", "old"), "squad").agg(moved).first()[0] or 0.0
    total = scores.agg(F.sum("score")).first()[0]
    owed = credit.groupBy(F.col("owed").alias("squad")).agg(F.sum("credit").alias("later_90s"))
    ranked = scores.join(owed, "squad", "left").select(
        "squad", F.coalesce("later_90s", F.lit(0.0)).alias("later_90s"), (F.col("score") / F.lit(total)).alias("score")
    )
    # One narrow row per club stands in this window.
    return ranked.withColumn("rank", F.rank().over(Window.orderBy(F.round("score", 8).desc())))
