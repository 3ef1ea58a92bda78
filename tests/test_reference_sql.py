"""Each query that has reference SQL returns exactly what DuckDB computes from the tables."""

import pytest

from pitchtab.plans import archive_queries, roster_queries, stats_queries
from tests.compare import duckdb_rows, normalized

TABLES = ["stat_pages", "roster_pages", "doc_files", "archive_files"]
CASES = [
    (module, name, sql)
    for module in (roster_queries, stats_queries, archive_queries)
    for name, sql in module.REFERENCE_SQL.items()
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, module, name, sql, which, request):
    base = request.getfixturevalue(which)
    got = getattr(module, name)(spark, base)
    want = duckdb_rows(base, sql, TABLES)
    got_rows = normalized(got.collect())
    assert len(got_rows) > 0
    assert got_rows == normalized(want)
