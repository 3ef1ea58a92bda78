"""Roster summaries against plain-Python counts over the stored records."""

from collections import Counter

import pytest

from pitchtab.plans import roster_queries as Q
from tests.compare import normalized
from tests.compare import table_rows
from tests.test_roster import stored_records

F = ["doc_id", "page_no", "table_idx", "row_idx", "season", "team", "name", "roster_designation",
     "current_status", "contract_thru", "option_years", "category", "roster_model", "team_gam_2025"]


@pytest.fixture(params=["sf_small", "sf_odd"])
def case(spark, request):
    base = request.getfixturevalue(request.param)
    recs = [dict(zip(F, r)) for r in stored_records(spark, base)]
    return base, recs


def ranked(counter_by_doc, k=None):
    out = []
    for doc, c in counter_by_doc.items():
        items = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        for rank, (v, n) in enumerate(items, 1):
            if k is None or rank <= k:
                out.append((doc, v, n, rank))
    return out


def by_doc(recs, field):
    c = {}
    for r in recs:
        c.setdefault(r["doc_id"], Counter())[r[field]] += 1
    return c


def test_counts_and_rankings(spark, case):
    base, recs = case
    assert normalized(Q.roster_category_counts(spark, base).collect()) == normalized(ranked(by_doc(recs, "category")))
    assert normalized(Q.roster_team_top10(spark, base).collect()) == normalized(ranked(by_doc(recs, "team"), 10))
    status = [r for r in ranked(by_doc(recs, "current_status"), 10) if r[1] != ""]
    assert normalized(Q.roster_status_top10(spark, base).collect()) == normalized(status)
    totals = [(d, len(set(r["team"] for r in recs if r["doc_id"] == d)), sum(1 for r in recs if r["doc_id"] == d))
              for d in {r["doc_id"] for r in recs}]
    assert normalized(Q.roster_totals(spark, base).collect()) == normalized(totals)


def test_report_adds_up(spark, case):
    base, recs = case
    for row in Q.roster_doc_report(spark, base).collect():
        cats = [row.n_designated, row.n_u22, row.n_tam, row.n_homegrown, row.n_generation_adidas, row.n_standard]
        assert sum(cats) == row.n_players == sum(1 for r in recs if r["doc_id"] == row.doc_id)


def test_preview_duplicates_and_changes(spark, case):
    base, recs = case
    want = []
    for doc in {r["doc_id"] for r in recs}:
        rows = sorted((r for r in recs if r["doc_id"] == doc), key=lambda r: (r["page_no"], r["table_idx"], r["row_idx"]))
        want += [(doc, i + 1, r["team"], r["name"], r["category"], r["contract_thru"]) for i, r in enumerate(rows[:10])]
    assert normalized(Q.roster_preview(spark, base).collect()) == normalized(want)

    groups = {}
    for r in recs:
        groups.setdefault((r["doc_id"], r["team"], r["name"]), []).append(
            tuple(r[f] for f in F[7:]))
    dups = [(k[0], k[1], k[2], len(v), len(set(v))) for k, v in groups.items() if len(v) > 1]
    assert normalized(Q.roster_duplicate_records(spark, base).collect()) == normalized(dups)

    seasons = {}
    for r in recs:
        if r["season"] in ("2024", "2025"):
            seasons.setdefault((r["team"], r["name"]), set()).add(r["season"])
    changes = [(t, n, next(iter(s))) for (t, n), s in seasons.items() if len(s) == 1]
    assert normalized(Q.roster_season_changes(spark, base).collect()) == normalized(changes)


def test_season_overwrite_keeps_newest_document(spark, case):
    base, recs = case
    files = {f["path"]: f["modified_at"] for f in table_rows(base, "doc_files")}
    best = {}
    for d in {r["doc_id"] for r in recs}:
        season = next(r["season"] for r in recs if r["doc_id"] == d)
        key = (files[d], d)
        if season not in best or key > best[season]:
            best[season] = key
    winners = {v[1] for v in best.values()}
    got = Q.roster_season_overwrite(spark, base).select("doc_id").distinct().collect()
    assert {r.doc_id for r in got} == winners


def test_budget_history_ranks_documents_newest_first(spark, case):
    base, _ = case
    rows = Q.roster_budget_history(spark, base).collect()
    assert rows
    groups = {}
    for r in rows:
        groups.setdefault((r.season, r.team), []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: r.doc_rank)
        assert [r.doc_rank for r in members] == list(range(1, len(members) + 1))
        keys = [(r.modified_at, r.doc_id) for r in members]
        assert keys == sorted(keys, reverse=True)
    context = {(r.doc_id, r.page_no): r for r in Q.page_context_fill(spark, base).collect()}
    for r in rows:
        first = context[(r.doc_id, r.first_page)]
        assert first.team == r.team
        assert (first.roster_model or "", first.gam or "") == (r.roster_model, r.gam)
