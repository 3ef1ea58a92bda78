"""Glossary rules on invented pages, with the expected entries written out."""

from pitchtab.operators import glossary as G
from pitchtab.operators import page_parse as PP


def test_page_glossary_merges_text_and_tooltips(spark):
    # A made-up page: a key defined twice, a tooltip for a known and for a new key, one equal to its key.
    html = """<table><tr><th data-tip="Goals from tip">Gls</th><th aria-label="Assists &lt;i&gt;made&lt;/i&gt;">Ast</th>
    <th data-tip="Rk">Rk</th><th data-tip="Goals < 5 per game">Low</th></tr><tr><td>1</td></tr></table>
    <pre>\nGls -- First meaning\nGls -- Goals scored The number of goals\nxG -- Expected Goals Expected Goals\n</pre>"""
    pages = spark.createDataFrame([(1, html)], "fetch_id long, html string")
    got = G.page_glossary(PP.parse_bodies(PP.usable_fetches(pages)))
    assert sorted((r.abbrev, r.label, r.source) for r in got.collect()) == [
        ("Ast", "Assistsmade", "tooltip"),
        ("Gls", "Goals scored", "text"),
        ("Low", "Goals < 5 per game", "tooltip"),
        ("xG", "Expected Goals", "text"),
    ]


def test_pair_rules_on_made_up_text(spark):
    # Made-up glossary lines covering the documented edge cases.
    text = "G-PK -- Open play\nCmp% -- Rate\nA -- x B -- y\nR -- Rate Minimum 30 games The share\nK -- Key Passes Key Passes extra\nZ -- Goals Goals\n"
    df = spark.createDataFrame([(b"k", text, [], [])], "body_key binary, text string, tables array<string>, tips array<struct<abbrev:string,raw_label:string,label:string>>")
    pairs = {r.abbrev: r.label for r in G.cleaned_pairs(G.text_pairs(df)).collect()}
    assert pairs == {
        "PK": "Open play",
        "A": "x B -- y",
        "R": "Rate Minimum 30 games",
        "K": "Key Passes",
        "Z": "Goals Goals",
    }
