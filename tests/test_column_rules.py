"""Rules between archive columns, and columns matched across seasons, on files made up for the test."""

import datetime
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

from pitchtab.operators.column_match import distribution_distance
from pitchtab.plans import archive_queries
from pitchtab.sources import tables


def store(spark, folder, files):
    saved = datetime.datetime(2025, 1, 1)
    rows = [(f"/a/{name}", name, saved, "\n".join(",".join(r) for r in records) + "\n") for name, records in files.items()]
    spark.createDataFrame(rows, tables.ARCHIVE_FILES).write.parquet(f"{folder}/archive_files.parquet")
    return str(folder)


def number(text):
    try:
        return Decimal(text)
    except ArithmeticError:
        return None


def plain_rules(records):
    """All rules of up to three columns, each checked by itself."""
    n, width, held, out = len(records), len(records[0]), set(), []
    for size in range(4):
        for chosen in combinations(range(width), size):
            groups = defaultdict(list)
            for line, r in enumerate(records, 1):
                groups[tuple(r[c] for c in chosen)].append((line, r))
            groups = [g for g in groups.values() if len(g) > 1]
            for to in set(range(width)) - set(chosen):
                broken = []
                for g in groups:
                    counts = Counter(r[to] for _, r in g)  # in order of first occurrence
                    best = max(counts, key=counts.get)
                    broken += [line for line, r in g if r[to] != best]
                sums = [(line, [number(r[c]) for c in (*chosen, to)]) for line, r in enumerate(records, 1)]
                sums = [(line, v) for line, v in sums if None not in v]
                wrong = [line for line, v in sums if sum(v[:-1]) != v[-1]]
                for kind, covered, bad in (("determines", sum(map(len, groups)), broken), ("sum", len(sums), wrong)):
                    if covered and 2 * covered >= n and 20 * len(bad) <= covered:
                        held.add((kind, chosen, to))
                        if size and not any((kind, s, to) in held for k in range(size) for s in combinations(chosen, k)):
                            out.append((kind, list(chosen), to, covered, sorted(bad)))
    return sorted(out)


def test_rules_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(11)
    records = []
    for i in range(240):
        club, half = rng.randrange(6), rng.choice(["", "x", "y"])
        a, b, c = (rng.randrange(40) for _ in range(3))
        total = a + b + (1 if i in (7, 90) else 0)
        city = f"city{club}" if i != 30 else "city?"
        records.append([str(i), f"club{club}", half, city, f"{club}{half}", str(a), f"{b / 4}", f"+{c}.0", str(total) if i % 9 else "-", f"{a + b / 4 + c:.2f}", "0", "n"])
    files = {"2024_Standard.csv": [["h"] * 12, *records], "2025_Misc.csv": [["a", "b"], ["1", "2"]], "2025_Empty.csv": [["a"]]}
    found = archive_queries.archive_dependencies(spark, store(spark, tmp_path / "t", files)).collect()
    assert {(r.season, r.topic) for r in found} == {(2024, "Standard")}
    got = sorted((r.kind, r.from_cols, r.to_col, r.n_covered, r.broken_lines) for r in found)
    expected = plain_rules(records)
    assert ("determines", [1], 3, 240, [31]) in expected and ("sum", [5, 6, 7], 9, 240, []) in expected
    assert ("determines", [1, 2], 4, 240, []) in expected
    assert got == expected


def test_columns_are_matched_by_name_then_by_values(spark, tmp_path):
    def rows(n, start=0):
        return [[f"p{i}", str(i % 50 + start), str(i % 7), "FW" if i % 2 else "DF", "", f"u{i}"] for i in range(n)]

    files = {
        "2023_Misc.csv": [["Player", "Min", "Gls", "Pos", "Gone", "Id"], *rows(100)],
        "2025_Misc.csv": [["Player", "Minutes", "Goals", "Position", "New", "Id"], *rows(200, 5)],
        "2025_Other.csv": [["Player"], ["a"]],
    }
    found = archive_queries.archive_column_match(spark, store(spark, tmp_path / "t", files)).collect()
    got = {(r.col_idx, r.next_col_idx): (r.column_name, r.next_column_name, r.matched_by, r.distance) for r in found}
    assert {(r.topic, r.season, r.next_season) for r in found} == {("Misc", 2023, 2025)}
    shift = round(distribution_distance(Counter(i % 7 for i in range(100)), Counter(i % 7 for i in range(200))), 6)
    assert got == {
        (0, 0): ("Player", "Player", "name", None),
        (5, 5): ("Id", "Id", "name", None),
        (1, 1): ("Min", "Minutes", "values", 0.1),
        (2, 2): ("Gls", "Goals", "values", shift),
        (3, 3): ("Pos", "Position", "values", 0.0),
        (4, None): ("Gone", None, None, None),
        (None, 4): (None, "New", None, None),
    }
