"""Approximate queries checked against exact answers with their stated tolerances."""

import math

from pyspark.sql import functions as F

from pitchtab.operators import archive as A
from pitchtab.plans import archive_queries, stats_queries


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    return any(x == v and abs((i + 1) - target) <= 0.01 * n for i, x in enumerate(values))


def test_page_size_quantiles(spark, sf_small):
    sizes = {}
    for r in stats_queries.stat_page_scan(spark, sf_small).collect():
        sizes.setdefault(r.topic, []).append(r.n_chars)
    got = stats_queries.stat_page_size_quantiles(spark, sf_small).collect()
    assert {r.topic for r in got} == set(sizes)
    for r in got:
        assert r.n_pages == len(sizes[r.topic])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(sizes[r.topic], v, q)


def test_archive_player_count(spark, sf_small):
    named = A.archive_files(spark.read.parquet(f"{sf_small}/archive_files.parquet"))
    exact = (
        A.with_roles(A.good_records(A.records(named)))
        .where(F.col("player").isNotNull())
        .groupBy("season")
        .agg(F.count_distinct("player").alias("n"))
        .collect()
    )
    got = {r.season: r.n_players_approx for r in archive_queries.archive_player_count_approx(spark, sf_small).collect()}
    assert exact and set(got) == {r.season for r in exact}
    for r in exact:
        assert abs(got[r.season] - r.n) <= 0.05 * r.n


def test_label_heavy_hitters(spark, sf_small):
    rows = stats_queries.page_glossary(spark, sf_small).groupBy("label").count().collect()
    n = sum(r["count"] for r in rows)
    counts = {r.label: r["count"] for r in rows}
    got = {r.label: r.n_approx for r in stats_queries.glossary_label_heavy_hitters(spark, sf_small).collect()}
    assert got
    for label, c in counts.items():
        if c >= 0.01 * n:
            assert label in got
        if c < 0.005 * n:
            assert label not in got
    for label, v in got.items():
        assert abs(v - counts[label]) <= 0.005 * n
