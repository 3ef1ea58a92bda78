"""The stats extraction on an invented page, with the expected cells written out, and streams of folder tables."""

import datetime

from pitchtab.operators import page_parse
from pitchtab.plans import stats_queries
from pitchtab.sources import tables
from pitchtab.streaming import streams

# A made-up page: a squad table, then the player table with a repeated header row among 60 players.
PLAYERS = "".join(f"<tr><td>{i}</td><td>P{i}</td><td>Reds</td><td>1,{i:03d}</td></tr>" for i in range(60))
PAGE = (
    "<table><tr><th>Squad</th></tr><tr><td>Reds</td></tr></table>"
    "<table><thead><tr><th></th><th></th><th></th><th>Playing Time</th></tr><tr><th>Rk</th><th>Player</th><th>Squad</th><th>Min</th></tr></thead>"
    f"<tbody><tr><td>Rk</td><td>Player</td><td>Squad</td><td>Min</td></tr>{PLAYERS}</tbody></table><p>\nMin -- Minutes\n</p>"
)


def stored(spark, folder):
    day = datetime.datetime(2025, 1, 1)
    rows = [
        (1, "u1", 2025, "standard", day, 200, PAGE),
        (2, "u2", 2025, "standard", day, 200, "<table><tr><th>Player</th><th>Squad</th></tr><tr><td>a</td><td>b</td></tr></table>"),
        (3, "u3", None, "misc", day, 0, None),
        (4, "u4", None, "Misc", day, 503, "<p>wait</p>"),
        (5, "u5", None, "misc", day, 200, '<table><tr><td colspan="999999999">x</td></tr></table>'),
        (6, "u1", 2025, "standard", day, 200, PAGE),
    ]
    spark.createDataFrame(rows, tables.STAT_PAGES).repartition(3).write.parquet(f"{folder}/stat_pages.parquet")
    return str(folder)


def test_small_files_are_streamed_together(spark, tmp_path):
    base = stored(spark, tmp_path / "t")
    together, singly = [], []
    streams.run_batches(streams.file_stream(spark, base, "stat_pages"), lambda batch, _: together.append(batch.count()), str(tmp_path / "a"))
    one = streams.file_stream(spark, base, "stat_pages", batch_bytes=1)
    streams.run_batches(one, lambda batch, _: singly.append(batch.count()), str(tmp_path / "b"))
    assert together == [6]
    assert len(singly) == 3 and sum(singly) == 6


def test_fetches_share_a_page_without_another_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(page_parse, "SHARED_BY", 2)
    pages = spark.range(9).selectExpr("id AS fetch_id", "if(id < 7, '<p>one</p>', '<p>two</p>') AS html")
    fetches = page_parse.usable_fetches(pages)
    shared = page_parse.parse_shared(fetches, page_parse.fetch_keys(fetches))
    assert rows(page_parse.per_fetch(shared), "fetch_id", "text") == [(i, "one" if i < 7 else "two") for i in range(9)]
    assert shared.count() > 2
    base = stored(spark, tmp_path / "t")
    for query in (stats_queries.cell_normalize, stats_queries.column_name_clean, stats_queries.page_text_extract):
        after_reading = query(spark, base)._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[0]
        assert "Exchange" not in after_reading and "Join" not in after_reading


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_reports_on_extracted_pages(spark, tmp_path):
    base = stored(spark, tmp_path / "t")
    names = ["0_Rk", "1_Player", "2_Squad", "Min"]
    preview = rows(stats_queries.stats_preview(spark, base), "fetch_id", "row_idx", "cells")
    assert preview == [(fetch, i, [str(i), f"P{i}", "Reds", f"1,{i:03d}"]) for fetch in (1, 6) for i in range(10)]
    summary = rows(stats_queries.stats_summary(spark, base), "fetch_id", "n_rows", "labels", "n_definitions")
    assert summary == [(fetch, 60, [*names[:3], "Minutes"], 1) for fetch in (1, 6)]
    missing = rows(stats_queries.unlabelled_columns(spark, base), "fetch_id", "n_columns", "n_labelled", "missing")
    assert missing == [(fetch, 4, 1, names[:3]) for fetch in (1, 6)]
    typed = stats_queries.stats_typed_cells(spark, base).where("fetch_id = 6 AND row_idx = 7")
    assert rows(typed, "col_idx", "column_name", "dtype", "value", "value_double") == [
        (0, "0_Rk", "long", "7", 7.0),
        (1, "1_Player", "string", "P7", None),
        (2, "2_Squad", "string", "Reds", None),
        (3, "Minutes", "long", "1007", 1007.0),
    ]
    outcomes = rows(stats_queries.stat_page_fetch_outcomes(spark, base), "topic", "status_code", "outcome", "n_fetches")
    assert outcomes == [("misc", 0, "empty", 1), ("misc", 200, "ok", 1), ("misc", 503, "blocked", 1), ("standard", 200, "ok", 3)]


def test_corpus_glossary_reports(spark, tmp_path):
    day = datetime.datetime(2025, 1, 1)
    later = datetime.datetime(2025, 1, 2)
    # Made-up pages: one fetched twice, one that defines a key otherwise.
    rows_in = [
        (1, "a", 2025, "x", later, 200, "<pre>\nGls -- Goals\nAst -- Assists\n</pre>"),
        (2, "a", 2025, "x", day, 200, "<pre>\nGls -- Goals\nAst -- Assists\n</pre>"),
        (3, "b", 2025, "x", later, 200, '<pre>\nGls -- Scored\n</pre><table><tr><th data-tip="Assists">Ast</th></tr></table>'),
    ]
    spark.createDataFrame(rows_in, tables.STAT_PAGES).write.parquet(f"{tmp_path}/t/stat_pages.parquet")
    base = str(tmp_path / "t")
    labels = rows(stats_queries.glossary_corpus_labels(spark, base), "abbrev", "label", "source", "n_fetches", "first_seen")
    assert labels == [
        ("Ast", "Assists", "text", 2, day),
        ("Ast", "Assists", "tooltip", 1, later),
        ("Gls", "Goals", "text", 2, day),
        ("Gls", "Scored", "text", 1, later),
    ]
    assert rows(stats_queries.glossary_conflicts(spark, base), "abbrev", "n_labels", "labels") == [("Gls", 2, ["Goals", "Scored"])]
