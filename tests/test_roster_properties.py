"""Roster properties on small made-up documents."""

import datetime

from pyspark.sql import functions as F

from pitchtab.operators import roster as R
from pitchtab.operators import roster_reports as RR
from pitchtab.sources import tables
from tests.compare import normalized

HEADER = ["NAME", "ROSTER DESIGNATION", "CURRENT STATUS", "CONTRACT THRU", "OPTION YEARS"]


def _pages(spark, rows):
    return spark.createDataFrame(rows, tables.ROSTER_PAGES)


def _files(spark, paths):
    now = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(p, "/intake", p.rsplit("/", 1)[-1], 1, now) for p in paths], tables.DOC_FILES
    )


def test_context_never_crosses_documents(spark):
    # Made-up documents: A names its club on page 4; B never names one.
    a, b = "/intake/2025 Club Roster Profile A.pdf", "/intake/2024 Club Roster Profile B.pdf"
    table = [HEADER, ["SENIOR ROSTER", None], [" Ada Vale ", "Homegrown", "Active", "2026"], [], None, ["Kaname Ito", "TAM Player"]]
    rows = [
        (a, "A.pdf", 4, "ALPHA FC | ROSTER PROFILE\n2025 GAM AVAILABLE $1,250,000", [table]),
        (a, "A.pdf", 5, None, [table]),
        (a, "A.pdf", 6, "continued", [table]),
        (a, "A.pdf", 6, "continued", [table]),
        (b, "B.pdf", 4, "continued", [table]),
        (b, "B.pdf", 5, "still no heading", [table]),
    ]
    recs = R.roster_records(_pages(spark, rows), _files(spark, [a, b])).collect()
    assert {r.doc_id for r in recs} == {a}
    assert sorted((r.page_no, r.name, r.category, r.contract_thru, r.option_years, r.team_gam_2025) for r in recs) == [
        (4, "Ada Vale", "Homegrown", "2026", "", "1250000"),
        (6, "Ada Vale", "Homegrown", "2026", "", "1250000"),
    ]
    assert all(r.season == "2025" and r.team == "ALPHA FC" for r in recs)
    files = _files(spark, [a, b, "/intake/2024 Club Roster Profile C.pdf"])
    empty = RR.empty_documents(R.select_documents(files), _pages(spark, rows), R.roster_records(_pages(spark, rows), files))
    assert sorted(tuple(r) for r in empty.collect()) == [
        (b, "2024 Club Roster Profile B.pdf", 2, 0),
        ("/intake/2024 Club Roster Profile C.pdf", "2024 Club Roster Profile C.pdf", 0, 0),
    ]


def test_records_do_not_depend_on_partitioning(spark, sf_odd):
    pages, files = tables.roster_pages(spark, sf_odd), tables.doc_files(spark, sf_odd)
    base = R.roster_records(pages, files).collect()
    shuffled = pages.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    again = R.roster_records(shuffled, files.repartition(3)).collect()
    assert normalized(base) == normalized(again) and base
