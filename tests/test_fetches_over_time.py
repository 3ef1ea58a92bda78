"""Roster status at a fetch, silent urls and player counts by day, on pages made up for the test."""

import datetime
import random
from pitchtab.sources import tables
from pitchtab.streaming.silences import SilenceWatch


def day(n, hour=0):
    return datetime.datetime(2024, 1, 1, hour) + datetime.timedelta(days=n)


def page(players):
    """A made-up page with a player table of over 50 rows."""
    rows = "".join(f"<tr><td>{p}</td><td>{s}</td></tr>" for p, s in [*players, *[("", "x")] * 51])
    return f"<table><tr><th>Player</th><th>Squad</th></tr>{rows}</table>"


def plain_silences(fetches, days=30):
    newest = max(f[4] for f in fetches)
    out = []
    for url in {f[1] for f in fetches}:
        own = {f[0]: f for f in fetches if f[1] == url}.values()
        good = {f[4] for f in own if f[5] == 200 and f[6]}
        for start in good | {min(f[4] for f in own)}:
            end = min((g for g in good if g > start), default=None)
            if (end or newest) - start > datetime.timedelta(days=days):
                failed = [f for f in own if not (f[5] == 200 and f[6]) and start <= f[4] <= (end or newest)]
                out.append((url, start, end, len(failed)))
    return sorted(out, key=str)


def test_silences_whatever_the_order_of_arrival(spark, tmp_path):
    rng = random.Random(4)
    fetches = []
    for i in range(160):
        status, html = rng.choice([(200, "x"), (200, ""), (200, None), (503, "wait"), (0, None)])
        fetches.append((i, f"u{rng.randrange(5)}", 2024, "x", day(rng.randrange(900), rng.randrange(24)), status, html))
    fetches += [(500, "once", 2024, "x", day(3), 503, None), (501, "late", 2024, "x", day(899), 200, "x"), fetches[0]]
    watch = SilenceWatch(spark, str(tmp_path / "watch"))
    for n in range(3):
        watch.handle(spark.createDataFrame(fetches[n::3], tables.STAT_PAGES), n)
        so_far = [f for m in range(n + 1) for f in fetches[m::3]]
        assert sorted((tuple(r) for r in watch.alerts().collect()), key=str) == plain_silences(so_far)
    watch.handle(spark.createDataFrame(fetches[:5], tables.STAT_PAGES), 2)
    assert watch.alerts().count() == len(plain_silences(fetches)) > 5


def test_stored_fetches_are_one_file_a_part(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", 2024, "x", day(i), 200, "x") for i in range(40)], tables.STAT_PAGES).repartition(4)
    SilenceWatch(spark, str(tmp_path / "watch")).handle(pages, 0)
    assert len(list((tmp_path / "watch" / "fetches").rglob("*.parquet"))) == 1
