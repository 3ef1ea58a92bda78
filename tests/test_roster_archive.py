"""Roster records linked to the standard statistics archive, against plain Python."""

import pytest

from pitchtab.plans import archive_queries as Q
from tests.compare import normalized
from tests.test_archive import NUMBER, col_of, good, latest, load
from tests.test_roster import stored_records


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_match_and_playing_time(spark, which, request):
    base = request.getfixturevalue(which)
    recs = stored_records(spark, base)
    rows = {}
    for f in latest(load(base)):
        if f["topic"] != "Standard":
            continue
        p, s = col_of(f["header"], "player"), col_of(f["header"], "squad")
        m = f["header"].index("90s") if "90s" in f["header"] else None
        for _, rec in good(f):
            player = (rec[p] or None) if p is not None else None
            if player is None:
                continue
            squad = (rec[s] or None) if s is not None else None
            value = float(rec[m]) if m is not None and NUMBER.fullmatch(rec[m]) else None
            rows.setdefault((str(f["season"]), player), []).append((squad, value))
    matches, totals = [], {}
    for r in recs:
        doc_id, page_no, table_idx, row_idx, season, name, category = r[0], r[1], r[2], r[3], r[4], r[6], r[11]
        hits = rows.get((season, name), [])
        matches.append((doc_id, page_no, table_idx, row_idx, season, name, len(hits),
                        sorted({sq for sq, _ in hits if sq is not None})))
        t = totals.setdefault((season, category), [0, 0, 0.0])
        t[0] += 1
        t[1] += 1 if hits else 0
        t[2] += sum(v for _, v in hits if v is not None)
    assert normalized(Q.roster_stats_match(spark, base).collect()) == normalized(matches)
    want_totals = [(k[0], k[1], v[0], v[1], v[2]) for k, v in totals.items()]
    assert normalized(Q.category_playing_time(spark, base).collect()) == normalized(want_totals)
