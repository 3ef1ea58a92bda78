"""Physical plans keep Python to the designed passes and windows partitioned."""

import re

import pytest

from pitchtab.operators import page_parse
from pitchtab.plans import archive_queries, roster_queries, stats_queries
from pitchtab.sources import tables

QUERIES = [
    (roster_queries, "roster_category_counts"),
    (roster_queries, "roster_preview"),
    (roster_queries, "page_context_fill"),
    (stats_queries, "stat_page_change_log"),
    (stats_queries, "column_label_lookup"),
    (stats_queries, "page_glossary"),
    (archive_queries, "archive_minutes_leaders"),
    (archive_queries, "roster_stats_match"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_plan_shape(spark, sf_small, module, name):
    df = getattr(module, name)(spark, sf_small)
    plan = _plan(df)
    # Only the page and CSV passes run Python, and only as Arrow batch maps.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Every window is partitioned by a key.
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), f"unpartitioned window in {name}"


PRUNED = [
    (roster_queries, "page_context_fill", "tables"),
    (stats_queries, "stat_page_change_log", "topic"),
]


@pytest.mark.parametrize("module,name,absent", PRUNED, ids=[q[1] for q in PRUNED])
def test_scans_read_only_needed_columns(spark, sf_small, module, name, absent):
    plan = _plan(getattr(module, name)(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^ ]*>)", plan)
    assert schemas and all(absent not in s for s in schemas)


def test_page_sources_are_shuffled_once_and_parsed_pages_never_broadcast(spark, sf_small):
    parsed = page_parse.parse_bodies(page_parse.usable_fetches(tables.stat_pages(spark, sf_small)))
    exchanges = [line for line in parsed._jdf.queryExecution().explainString(_formatted(spark)).split("\n\n") if re.search(r"\) Exchange\n", line)]
    assert sum("html#" in e.split("Arguments:")[0] for e in exchanges) == 1
    for name in ("stat_table_extract", "page_glossary", "column_label_lookup"):
        plan = _plan(getattr(stats_queries, name)(spark, sf_small))
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def _formatted(spark):
    return spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")


def test_label_counts_are_not_worked_out_twice(spark, sf_small):
    assert "MapInArrow" not in _plan(stats_queries.glossary_label_heavy_hitters(spark, sf_small))


def test_unlabelled_columns_are_counted_without_a_shuffle_of_their_own(spark, sf_small):
    counted, looked_up = (_plan(getattr(stats_queries, name)(spark, sf_small)) for name in ("unlabelled_columns", "column_label_lookup"))
    assert counted.count("Exchange") == looked_up.count("Exchange")
