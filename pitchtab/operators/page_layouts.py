"""Pages grouped by the column names of their tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtab.functions.ordered import previous_row
from pitchtab.operators.components import connected_components
from pitchtab.session import cut_lineage


def table_names(annotated: DataFrame) -> DataFrame:
    """``body_key`` and ``names``: the distinct column names of all tables of a page that has any."""
    names = F.array_sort(F.array_distinct(F.flatten(F.transform("tables", lambda t: t["names"]))))
    return annotated.where(F.size("tables") > 0).select("body_key", names.alias("names"))


def alike_sets(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``set_id`` whose ``names`` agree in at least 80% of all names of either.

    Two such sets share one of their rarest names: among n names, one of the n/5 + 1 rarest. Only sets
    that meet there are compared, and only if one is not more than a fifth smaller than the other.
    """
    counts = sets.select(F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("n"))
    rarest = (
        sets.select("set_id", F.explode("names").alias("name"))
        .join(counts, "name")
        .groupBy("set_id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "name"))).alias("by_rarity"))
        .select("set_id", F.explode(F.slice("by_rarity", 1, F.expr("size(by_rarity) div 5 + 1"))).alias("rare"))
        .select("set_id", "rare.name")
        .join(sets, "set_id")
    )
    a, b = rarest.alias("a"), rarest.alias("b")
    smaller, larger = F.least(F.size("a.names"), F.size("b.names")), F.greatest(F.size("a.names"), F.size("b.names"))
    shared = F.size(F.array_intersect("a.names", "b.names"))
    alike = (5 * smaller >= 4 * larger) & (5 * shared >= 4 * (smaller + larger - shared))
    met = (F.col("a.name") == F.col("b.name")) & (F.col("a.set_id") < F.col("b.set_id"))
    return a.join(b, met & alike).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def _only_in(names: str, others: str) -> Column:
    """Names that ``others`` lacks; none where there is nothing to compare with."""
    return F.coalesce(F.array_except(names, others), F.array().cast("array<string>"))


def page_layouts(fetches: DataFrame, names: DataFrame) -> DataFrame:
    """One row per fetch with tables: its layout, that of the url's previous fetch, and the names that came and went.

    ``fetches`` holds fetch_id, url, fetched_at and body_key, ``names`` is as ``table_names`` gives it. A layout is
    known by its smallest fetch_id. Only distinct sets of names are compared, however many pages show them.
    """
    names = cut_lineage(names.withColumn("names_key", F.sha2(F.to_json("names"), 256)))
    fetches = fetches.join(names.select("body_key", "names_key"), "body_key")
    first = fetches.groupBy("names_key").agg(F.min("fetch_id").alias("set_id"))
    sets = cut_lineage(first.join(names.groupBy("names_key").agg(F.any_value("names").alias("names")), "names_key"))
    linked = connected_components(alike_sets(sets.select("set_id", "names")))
    layouts = sets.join(linked, sets["set_id"] == linked["node"], "left").select(
        "names_key", "names", F.coalesce("component", "set_id").alias("layout_id")
    )
    hour = F.date_trunc("hour", "fetched_at")
    seen = previous_row(fetches, ["url"], ["fetched_at", "fetch_id"], ["fetched_at", "fetch_id", "names_key"], hour)
    before = layouts.select(
        F.col("names_key").alias("prev_names_key"), F.col("names").alias("prev_names"), F.col("layout_id").alias("prev_layout_id")
    )
    return seen.join(layouts, "names_key").join(before, "prev_names_key", "left").select(
        "fetch_id", "url", "layout_id", "prev_layout_id",
        _only_in("names", "prev_names").alias("added_names"), _only_in("prev_names", "names").alias("removed_names"),
    )
