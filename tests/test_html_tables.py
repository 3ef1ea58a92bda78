"""Page reading and table naming on small made-up pages."""

from html.parser import HTMLParser

from pyspark.sql import functions as F

from pitchtab.functions import html_doc
from pitchtab.functions.html_doc import read_page, tooltip_label
from pitchtab.operators import page_parse as PP
from pitchtab.operators import stat_tables as ST

# A made-up page: a commented-out table, a hidden table, a squad table and a
# player table with a blank/spanning group header and a repeated header row.
PAGE = """<html><head><title>T</title><script>var x = '<table><tr><td>no</td></tr></table>';</script></head><body>
<!-- <table><tr><th>Player</th></tr><tr><td>hidden in comment</td></tr></table> -->
<div style="display: none"><table><tr><th>Player</th><th>Squad</th></tr><tr><td>a</td><td>b</td></tr></table></div>
<table><thead><tr><th>Squad</th><th># Pl</th></tr></thead><tbody><tr><td>Alpha &amp; Co</td><td>1,234</td></tr></tbody></table>
<table>
<thead>
<tr><th></th><th colspan="2">Performance</th><th data-tip="&lt;b&gt;Goals&lt;/b&gt;&lt;br&gt; scored">Gls</th></tr>
<tr><th aria-label="Rank">Rk</th><th>Player</th><th>Squad</th><th><span data-tip="Inner tip">Gls</span></th></tr>
</thead>
<tbody>
<tr><td>1</td><td>Ana<br>Lima</td><td rowspan="2">Reds</td><td>+0.16</td></tr>
<tr><td>2</td><td>Player</td><td>N/A</td></tr>
<tr><td>3</td><td>  Bo   Vale </td><td>Blues</td></tr>
</tbody>
<tfoot><tr><td>Total</td></tr></tfoot>
</table>
<table><tr><td></td><td> </td></tr></table>
<table><tr><th>A</th><th>A</th><th></th></tr><tr><td>1</td><td>2</td><td>3</td></tr></table>
</body></html>"""


def test_reader_finds_visible_tables_only():
    page = read_page(PAGE)
    tables = page["tables"]
    assert len(tables) == 3
    squad, player, plain = tables
    assert squad["header"] == [["Squad", "# Pl"]]
    assert squad["rows"] == [["Alpha & Co", "1,234"]]
    assert player["n_header_rows"] == 2 and player["n_cols"] == 4
    assert player["header"] == [["", "Performance", "Performance", "Gls"], ["Rk", "Player", "Squad", "Gls"]]
    assert player["rows"] == [
        ["1", "Ana Lima", "Reds", "+0.16"],
        ["2", "Player", "Reds", "N/A"],
        ["3", "Bo Vale", "Blues", None],
        ["Total", None, None, None],
    ]
    assert plain["header"] == [["A", "A", ""]]


def test_text_and_tooltips():
    page = read_page(PAGE)
    assert "var x" not in page["text"] and "hidden in comment" not in page["text"]
    assert "Alpha & Co" in page["text"]
    tips = {(t["abbrev"], t["raw_label"]) for t in page["tips"]}
    assert ("Rk", "Rank") in tips
    assert ("Gls", "<b>Goals</b><br> scored") in tips
    assert ("Gls", "Inner tip") in tips
    assert tooltip_label("<strong>Saves</strong><br> Shots stopped") == "SavesShots stopped"
    assert tooltip_label("  plain ") == "plain"


def test_names_selection_and_cleaning(spark):
    df = spark.createDataFrame([(1, b"k", PAGE)], "fetch_id long, body_key binary, html string")
    parsed = PP.parse_bodies(df)
    tables = ST.explode_tables(ST.annotate(parsed)).orderBy("table_idx").collect()
    assert [t.names for t in tables] == [
        ["Squad", "# Pl"],
        ["Unnamed: 0_level_0_Rk", "Performance_Player", "Performance_Squad", "Gls_Gls"],
        ["A", "A.1", "Unnamed: 2"],
    ]
    assert [(t.has_player, t.has_squad) for t in tables] == [(False, True), (True, True), (False, False)]
    # Three body rows (plus the footer) are too few for the default threshold.
    assert ST.selected_tables(parsed).count() == 0
    sel = ST.drop_embedded_headers(ST.selected_tables(parsed, min_rows=3)).collect()[0]
    assert sel.table_idx == 1 and sel.player_idx == 1
    assert [k.source_row_idx for k in sel.kept] == [0, 2, 3]


def test_clean_names_and_cells(spark):
    df = spark.createDataFrame(
        [("Unnamed: 1_level_0_Player",), ("Per 90 Minutes_Gls",), ("Goals_GA",), ("Playing Time_Min",)], "raw string"
    )
    assert [r[0] for r in df.select(ST.clean_name(F.col("raw"))).collect()] == ["1_Player", "Gls", "Goals_GA", "Min"]
    cells = spark.createDataFrame([("1,234",), ("FW,MF",), ("N/A",), ("",), ("-1,000.5",), (None,)], "v string")
    assert [r[0] for r in cells.select(ST.normalize_cell(F.col("v"))).collect()] == ["1234", "FW,MF", None, None, "-1000.5", None]


def test_type_inference(spark):
    rows = [[["1", "+0.5", "26"], ["2", None, "29-026"]]]
    df = spark.createDataFrame([(r,) for r in rows], "rows array<array<string>>")
    got = df.select(ST.infer_types(F.col("rows"), F.lit(3))).first()[0]
    assert got == ["long", "double", "string"]
    empty = spark.createDataFrame([([[None], [None]],)], "rows array<array<string>>")
    assert empty.select(ST.infer_types(F.col("rows"), F.lit(1))).first()[0] == ["double"]


def test_wide_spans_are_expanded_in_full():
    (table,) = read_page('<table><tr><th colspan="1500">A</th></tr><tr><td>1</td></tr></table>')["tables"]
    assert table["n_cols"] == 1500 and table["header"] == [["A"] * 1500]


def test_pages_with_absurd_spans_give_no_tables():
    # Made-up markup whose spans would fill the memory.
    for cell in ('<td colspan="999999999">', '<td colspan="3000" rowspan="3000">', '<td rowspan="999999999">'):
        page = read_page(f"<table><tr><td>fine</td></tr></table><table><tr>{cell}A</td></tr></table><p>text</p>")
        assert page["oversized"] and page["tables"] == [] and "text" in page["text"]


def test_broken_markup_keeps_tables_whole():
    # Made-up broken markup: stray end tags in a cell, an unclosed hidden paragraph, an unknown section.
    html = "<div><p style='display:none'>x<table><tr><td>a</div></p></span></td><td>b</td></tr><![foo[x]]><tr><td>c</td></tr></table></div>"
    (table,) = read_page(html)["tables"]
    assert table["rows"] == [["a", "b"], ["c", None]]
    assert tooltip_label("<b>Goals < 5</b> per game") == "Goals < 5per game"


def test_rows_read_as_a_whole_equal_rows_read_tag_by_tag(monkeypatch):
    # Made-up rows: plain ones, and ones whose spans, references, styles or open tags need a closer look.
    rows = [
        '<tr class="thead"><th>Rk</th><th> Player </th></tr>',
        '<tr><th scope="row"> 1 </th><td><a href="/p/">Ana  Lima</a></td><td></td></tr>',
        "<tr><td>O&#39;Maren &amp; Co&nbsp;</td>\n <td><b>1</b>,234\n5</td></tr> ",
        "<tr><td>a &am<b>p;</b> b</td><td>AT&T</td></tr>",
        '<tr><td rowspan="2">x</td><td colspan="2">y</td></tr>',
        "<tr><td>z</td><td>w</td></tr>",
        '<tr><td style="display:none">gone</td><td>kept</td></tr>',
        "<tr><td>open<td>cells</tr>",
        '<tr><th data-tip="Goals">Gls</th><td>1 < 2</td></tr>',
        "<tr></tr>",
    ]
    orders = [rows, rows[::-1], rows[3:] + rows[:3], rows[:3], rows[:1]]
    pages = [f"<div{hidden}><table><tbody>{''.join(order)}</tbody></table></div>" for order in orders for hidden in ("", ' style="display:none"')]
    whole = [read_page(page) for page in pages]
    assert [read_page(page, with_tables=False) for page in pages] == [{**page, "tables": []} for page in whole]
    assert whole[6]["tables"][0]["rows"] == [["1", "Ana Lima", None], ["O'Maren & Co", "1,234 5", None]]
    monkeypatch.setattr("pitchtab.functions.html_doc._PageReader._plain_rows", lambda reader, at: at)
    assert whole == [read_page(page) for page in pages]


def test_plain_rows_are_not_read_tag_by_tag(monkeypatch):
    """Reading a long table must not take a call for each of its cells."""
    seen = []
    start = html_doc._PageReader.handle_starttag
    monkeypatch.setattr(html_doc._PageReader, "handle_starttag", lambda reader, tag, attrs: (seen.append(tag), start(reader, tag, attrs)))
    page = read_page("<table><tbody>" + '<tr><th scope="row">1</th><td class="right">2</td></tr>\n' * 500 + "</tbody></table>")
    assert page["tables"][0]["n_rows"] == 500
    assert seen == ["table", "tbody"]


def test_elements_of_text_are_taken_as_a_whole(monkeypatch):
    singly = []
    parse = HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: singly.append(i) or parse(self, i))
    lines = "<{0}>G+A -- Goals &amp; assists</{0}>\n" * 3
    page = '<table><tr><{1} data-tip="Goals">Gls</{1}><{1} aria-label="Age">A &lt; B</{1}></tr></table>' + lines
    got = read_page(page.format("p", "th"))
    assert len(singly) == 2  # the table and its row
    assert got == read_page(page.format("P", "TH"))
    assert [t["label"] for t in got["tips"]] == ["Goals", "Age"] and got["text"].startswith("GlsA < BG+A -- Goals & assists\n")


def test_text_and_tooltips_are_found_without_a_tree(monkeypatch):
    """Without tables, ordinary pages take no call for each tag, and give what the parser gives."""
    # Made-up pages: ordinary ones, then ones that only the parser can tell.
    head = '<!DOCTYPE html>\n<html><head><title>A &amp; B</title><script>x = "<th>";</script></head><!-- <th>no</th> -->'
    cells = '<th data-tip="&lt;b&gt;Goals&lt;/b&gt;">G<!-- - -->ls </th><th aria-label=""> <a data-tip="In"> A</a> &lt; B</th><th>Rk</th>'
    ordinary = [
        f"{head}<table><tr>{cells}</tr></table><p>a &am<b>p;</b> b &amp<i>;</i></p>",
        "no tags &amp",
        "",
        '<th data-tip="&#1;"><a title="x data-tip=" class="y">A</a><span data-tip="1" data-tip="2 &gt; 1">B</span></th>',
    ]
    odd = ["<th>a<td>b</th>", "<th>open", "1 < 2 <p>x", "<template><p>x</p></template>y", "<!-- a -- b --> c", "<script>'</p>'</script>d", "<P>e</P>", "<p title='>'>f"]
    whole = [read_page(page) for page in ordinary + odd]
    assert [read_page(page, with_tables=False) for page in ordinary + odd] == [{**page, "tables": []} for page in whole]
    assert [read_page(page, with_tables=False, with_tips=False)["text"] for page in ordinary + odd] == [page["text"] for page in whole]
    assert [read_page(page, with_tips=False) for page in ordinary + odd] == [{**page, "tips": []} for page in whole]
    monkeypatch.setattr(html_doc, "_PageReader", None)
    assert [read_page(page, with_tables=False) for page in ordinary[1:]] == [{**page, "tables": []} for page in whole[1:4]]
    assert read_page(ordinary[0], with_tables=False, with_tips=False)["text"] == whole[0]["text"]
