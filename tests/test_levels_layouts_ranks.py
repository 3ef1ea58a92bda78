"""Levels of a series, page layouts and club ranks, on values made up for the test."""

import datetime
import itertools
import math
import random

import numpy as np

from pitchtab.operators.form_breaks import form_levels, level_starts, rates
from pitchtab.operators.page_layouts import page_layouts
from pitchtab.operators.squad_rank import playing_times, rank_squads


def day(n):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)


def every_split(values):
    """The best split by trying all of them."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / max(n - 1, 1) / 2
    splits = []
    for count in range(n // 3 + 1):
        for breaks in itertools.combinations(range(3, n - 2), count):
            edges = [0, *breaks, n]
            if count and min(b - a for a, b in itertools.pairwise(edges)) < 3:
                continue
            levels = [values[a:b] for a, b in itertools.pairwise(edges)]
            cost = sum(sum((x - sum(lv) / len(lv)) ** 2 for x in lv) for lv in levels)
            splits.append((cost + 3 * noise * math.log(n) * count, count, [0, *breaks]))
    least = min(s[0] for s in splits)
    return min(s[1:] for s in splits if s[0] <= least + 1e-9)[1]


def test_levels_equal_the_best_of_all_splits():
    rng = random.Random(3)
    for _ in range(400):
        n = rng.randint(1, 14)
        values = [rng.choice([0, 5, 9]) if rng.random() < 0.1 else None for _ in range(n)]
        level = 1.0
        for i, v in enumerate(values):
            level = level if v is None else float(v)
            values[i] = level + rng.choice([0, 0, 0.5, rng.random()])
        assert level_starts(np.array(values)) == every_split(values), values


def test_levels_of_a_player(spark):
    fetches = [("u", n, day(n), bytes([n])) for n in range(8)]
    names = ["Player", "Save%", "Save%", "90s", "Gls/90"]
    rows = [
        (bytes([n]), player, None, nth, (names, [player, value, "7", "1", None]))
        for n in range(8)
        for player, nth, value in (("ann", 1, f"{10 * (n > 3) + n % 2}"), ("ann", 2, "99"), (None, 1, "1"))
    ]
    rows = spark.createDataFrame(rows, "body_key binary, player string, squad string, nth int, row struct<names:array<string>,values:array<string>>")
    fetches = spark.createDataFrame(fetches, "url string, fetch_id long, fetched_at timestamp_ntz, body_key binary")
    got = sorted(map(tuple, form_levels(fetches, rates(rows)).collect()), key=lambda r: r[4])
    assert got == [("u", "ann", None, "Save%", 1, 0, day(0), 4, 0.5), ("u", "ann", None, "Save%", 2, 4, day(4), 4, 10.5)]


def test_layouts_are_chains_of_alike_pages(spark):
    letters = [list("abcdefghij"), list("bcdefghijk"), list("cdefghijkl"), ["x"], list("abcdefghij")]
    names = spark.createDataFrame([(bytes([i]), n) for i, n in enumerate(letters)], "body_key binary, names array<string>")
    fetches = [(10, "u", day(0), 0), (11, "v", day(1), 1), (5, "u", day(2), 2), (7, "u", day(2), 3), (8, "u", day(9), 3), (9, "w", day(0), 4), (1, "w", day(0), 9)]
    fetches = spark.createDataFrame([(*f[:3], bytes([f[3]])) for f in fetches], "fetch_id long, url string, fetched_at timestamp_ntz, body_key binary")
    got = {r.fetch_id: tuple(r)[2:] for r in page_layouts(fetches, names).collect()}
    assert got == {
        10: (5, None, [], []),
        11: (5, None, [], []),
        5: (5, 5, ["k", "l"], ["a", "b"]),
        7: (7, 5, ["x"], list("cdefghijkl")),
        8: (7, 7, [], []),
        9: (5, None, [], []),
    }


def test_clubs_are_credited_for_former_players(spark):
    header = ["Rk", "7_90s", "90s"]
    rows = [
        (2023, "ann", "A", None, ["1", "9", "1"]), (2024, "ann", "B", None, ["1", "4", "6.5"]), (2025, "ann", "C", None, ["1", "", "2"]),
        (2023, "bob", "B", "1999", ["1", "-3", ""]), (2024, "bob", "C", "1999", ["1", "1", "1"]), (2024, "bob", "A", "2000", ["1", "8", "8"]),
        (2024, "cat", None, None, ["1", "5", "5"]), (2024, "dan", "D", None, ["1", "x", "-1"]), (2025, "dan", "A", None, ["1", "0", "0"]),
    ]
    records = spark.createDataFrame([(*r[:4], "T", header, r[4]) for r in rows], "season int, player string, squad string, born string, topic string, header array<string>, fields array<string>")
    got = {r.squad: r for r in rank_squads(playing_times(records)).collect()}
    debts = {"B": {"A": 6.5}, "C": {"A": 2, "B": 3}}
    score = dict.fromkeys("ABCD", 0.25)
    for _ in range(300):
        new = dict.fromkeys(score, 0.15 / 4)
        for club, value in score.items():
            owed = debts.get(club) or dict.fromkeys(score, 1)
            for other, credit in owed.items():
                new[other] += 0.85 * value * credit / sum(owed.values())
        score = new
    assert {s: r.later_90s for s, r in got.items()} == {"A": 8.5, "B": 3.0, "C": 0.0, "D": 0.0}
    assert all(abs(got[s].score - score[s]) < 1e-9 for s in score)
    assert {s: r.rank for s, r in got.items()} == {"A": 1, "B": 2, "C": 3, "D": 3}
