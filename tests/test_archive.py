"""Archive queries against a plain-Python reading of the same files."""

import csv
import io
import re

import pyarrow.parquet as pq
import pytest

from pitchtab.plans import archive_queries as Q
from tests.compare import normalized

NAME = re.compile(r"([0-9]{4})_(.+)\.csv", re.S)
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)")


def load(base):
    files = []
    for r in pq.read_table(f"{base}/archive_files.parquet").to_pylist():
        m = NAME.fullmatch(r["file_name"])
        if not m:
            continue
        recs = list(csv.reader(io.StringIO(r["content"], newline="")))
        files.append(dict(path=r["path"], season=int(m.group(1)), topic=m.group(2), saved_at=r["saved_at"],
                          header=recs[0], records=recs[1:]))
    return files


def good(f):
    return [(i, rec) for i, rec in enumerate(f["records"], 1) if rec != f["header"] and len(rec) == len(f["header"])]


def latest(files):
    best = {}
    for f in files:
        k = (f["season"], f["topic"])
        if k not in best or (f["saved_at"], f["path"]) > (best[k]["saved_at"], best[k]["path"]):
            best[k] = f
    return list(best.values())


def col_of(header, word):
    for i, h in enumerate(header):
        if word in h.lower():
            return i
    return None


@pytest.fixture(params=["sf_small", "sf_odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_load_and_bad_lines(spark, base):
    files = load(base)
    want = []
    bad = []
    for f in files:
        for i, rec in enumerate(f["records"], 1):
            for c, v in enumerate(rec):
                name = f["header"][c] if c < len(f["header"]) else None
                want.append((f["path"], f["season"], f["topic"], i, c, name, v if v != "" else None))
            if rec == f["header"]:
                bad.append((f["path"], i, len(rec), len(f["header"]), "header_repeat"))
            elif len(rec) != len(f["header"]):
                bad.append((f["path"], i, len(rec), len(f["header"]), "field_count"))
    assert normalized(Q.stats_archive_load(spark, base).collect()) == normalized(want)
    assert normalized(Q.archive_bad_lines(spark, base).collect()) == normalized(bad)


def test_typed_cells(spark, base):
    want = []
    for f in load(base):
        for i, rec in good(f):
            for c, v in enumerate(rec):
                if NUMBER.fullmatch(v):
                    want.append((f["path"], i, c, f["header"][c], float(v)))
    got = Q.archive_typed_cells(spark, base).collect()
    assert normalized(got) == normalized(want)
    signs = {(r.path, r.line_no, r.col_idx): r.value_double for r in got}
    assert all(str(v) != "nan" for v in signs.values())


def test_players_and_squads(spark, base):
    multi, counts = {}, {}
    for f in latest(load(base)):
        p, s = col_of(f["header"], "player"), col_of(f["header"], "squad")
        for _, rec in good(f):
            player = rec[p] or None if p is not None else None
            squad = rec[s] or None if s is not None else None
            c = counts.setdefault(f["season"], [set(), set(), 0])
            c[2] += 1
            if squad:
                c[0].add(squad)
            if player:
                c[1].add(player)
            if player and squad:
                multi.setdefault((f["season"], f["topic"], player), set()).add(squad)
    want_multi = [(k[0], k[1], k[2], len(v), sorted(v)) for k, v in multi.items() if len(v) >= 2]
    want_counts = [(s, len(c[0]), len(c[1]), c[2]) for s, c in counts.items()]
    assert normalized(Q.archive_multi_club_players(spark, base).collect()) == normalized(want_multi)
    assert normalized(Q.archive_squad_counts(spark, base).collect()) == normalized(want_counts)


def test_minutes_leaders(spark, base):
    want = []
    for f in latest(load(base)):
        if "Min" not in f["header"]:
            continue
        m = f["header"].index("Min")
        p, s = col_of(f["header"], "player"), col_of(f["header"], "squad")
        rows = []
        for i, rec in good(f):
            if NUMBER.fullmatch(rec[m]):
                player = (rec[p] or None) if p is not None else None
                squad = (rec[s] or None) if s is not None else None
                rows.append((-float(rec[m]), player is not None, (player or "").encode(), i, player, squad, float(rec[m])))
        rows.sort(key=lambda r: r[:4])
        want += [(f["season"], f["topic"], k + 1, r[4], r[5], r[6]) for k, r in enumerate(rows[:10])]
    assert normalized(Q.archive_minutes_leaders(spark, base).collect()) == normalized(want)
