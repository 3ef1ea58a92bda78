"""Squad sums, changes between fetches and published archive files, on invented pages."""

import datetime

from pitchtab.plans import stats_queries
from pitchtab.sources import tables

FILLERS = [(f"P{i}", "Blues", "1") for i in range(51)]


def page(players, squads=()):
    """A made-up page: a player table, then a squad table."""
    rows = "".join(f"<tr><td>{p}</td><td>{s}</td><td>{m}</td></tr>" for p, s, m in [*players, *FILLERS])
    stated = "".join(f"<tr><td>{s}</td><td>{m}</td></tr>" for s, m in squads)
    return (
        f"<table><tr><th>Player</th><th>Squad</th><th>Min</th></tr>{rows}</table>"
        f"<table><tr><th>Squad</th><th>Min</th></tr>{stated}</table>"
    )


def store(spark, folder, name, fetches):
    spark.createDataFrame(fetches, tables.STAT_PAGES).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def day(n):
    return datetime.datetime(2025, 1, n)


def test_squad_sums(spark, tmp_path):
    html = page(
        [("a", "Reds", "1,000.5"), ("b", "Reds", "2.25"), ("c", "Greens", ""), ("d", "", "7")],
        [("Reds", "1002.75"), ("Reds", "5"), ("Blues", "50"), ("Golds", "3")],
    )
    base = store(spark, tmp_path / "t", "squad_pages", [(1, "u", 2025, "x", day(1), 200, html), (2, "v", 2025, "x", day(1), 200, None)])
    got = {r.squad: (r.fetch_id, r.col_idx, r.raw_name, r.player_sum, r.squad_value, r.agrees) for r in stats_queries.stats_team_aggregates(spark, base).collect()}
    assert got == {
        "Reds": (1, 2, "Min", 1002.75, 1002.75, True),
        "Blues": (1, 2, "Min", 51.0, 50.0, False),
        "Greens": (1, 2, "Min", None, None, None),
        "Golds": (1, 2, "Min", None, 3.0, None),
    }


def test_changes_between_fetches(spark, tmp_path):
    first = page([("a", "Reds", "1"), ("a", "Reds", "2"), ("b", "Reds", "3"), ("c", "", "4")])
    second = page([("c", "", "4"), ("a", "Reds", "1"), ("a", "Reds", "5"), ("d", "Reds", "3")])
    fetches = [
        (3, "u", 2025, "x", day(3), 200, second),
        (1, "u", 2025, "x", day(1), 200, first),
        (4, "u", 2025, "x", day(4), 200, second),
        (2, "u", 2025, "x", day(2), 200, "<table><tr><td>blocked</td></tr></table>"),
        (5, "v", 2025, "x", day(4), 200, first),
    ]
    base = store(spark, tmp_path / "t", "stat_pages", fetches)
    got = stats_queries.stats_refetch_changes(spark, base).collect()
    assert sorted((r.url, r.fetch_id, r.prev_fetch_id, r.player, r.squad, r.nth, r.change, r.changed_columns) for r in got) == [
        ("u", 3, 1, "a", "Reds", 2, "changed", ["Min"]),
        ("u", 3, 1, "b", "Reds", 1, "removed", []),
        ("u", 3, 1, "d", "Reds", 1, "added", []),
    ]
