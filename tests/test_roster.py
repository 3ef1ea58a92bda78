"""Roster rules on invented documents, with the expected records written out."""

import datetime

from pitchtab.operators import roster as R
from pitchtab.sources import tables

DOC = "/intake/2024 Club Roster Profile X.pdf"


def stored_records(spark, base):
    """All roster records of the stored tables, as tuples."""
    return [tuple(r) for r in R.roster_records(tables.roster_pages(spark, base), tables.doc_files(spark, base)).collect()]


def records(spark, pages):
    rows = [(DOC, DOC.rsplit("/", 1)[-1], page_no, text, found) for page_no, text, found in pages]
    files = spark.createDataFrame([(DOC, "/intake", DOC.rsplit("/", 1)[-1], 1, datetime.datetime(2025, 1, 1))], tables.DOC_FILES)
    return R.roster_records(spark.createDataFrame(rows, tables.ROSTER_PAGES), files)


def test_categories_headers_and_context(spark):
    # Made-up clubs and players.
    first = [
        ["NAME", "ROSTER DESIGNATION", "CURRENT STATUS", "CONTRACT THRU", "OPTION YEARS"],
        ["SENIOR ROSTER", None, None, None, None],
        ["Ana Lima", "Young Designated Player", "Active", "2026", "2027"],
        ["Bo Vale", "U22 Initiative", "International", "2025", ""],
        ["Cy Orr\n(on loan)", "TAM Player", None, "2025"],
        ["Di Roe", "Homegrown Player", "Active", "2028", "2029"],
        ["Ed Fox", "Generation adidas", "Active", "2028", "2029"],
        ["Flo Gray", "", "Active", "2028", "2029"],
    ]
    second = [["2024 ROSTER", None], ["ROSTER DESIGNATION", "NAME"], ["TAM Player", "Gil Hart"]]
    pages = [
        (1, "COVER FC | ROSTER PROFILE", [first]),
        (4, "ALPHA FC | ROSTER PROFILE\nRoster Construction Model: Model A\n2025 GAM AVAILABLE $1,250,000", [first]),
        (5, "continued", [second, [["only one row"]]]),
        (6, "BETA SC | ROSTER PROFILE", [second]),
    ]
    got = sorted((r.page_no, r.team, r.name.split("\n")[0], r.category, r.contract_thru, r.roster_model, r.team_gam_2025) for r in records(spark, pages).collect())
    a = ("Model A", "1250000")
    assert got == [
        (4, "ALPHA FC", "Ana Lima", "Designated Player", "2026", *a),
        (4, "ALPHA FC", "Bo Vale", "U22 Initiative", "2025", *a),
        (4, "ALPHA FC", "Cy Orr", "TAM Player", "2025", *a),
        (4, "ALPHA FC", "Di Roe", "Homegrown", "2028", *a),
        (4, "ALPHA FC", "Ed Fox", "Generation Adidas", "2028", *a),
        (4, "ALPHA FC", "Flo Gray", "Standard", "2028", *a),
        (5, "ALPHA FC", "Gil Hart", "TAM Player", "", *a),
        (6, "BETA SC", "Gil Hart", "TAM Player", "", *a),
    ]
