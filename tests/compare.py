"""Helpers to compare a Spark result with an expected row set, order-free."""

import math

import duckdb
import pyarrow.parquet as pq


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(base_dir, sql, names):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{base_dir}/{n}.parquet')")
    return con.execute(sql).fetchall()


def table_rows(base_dir, name):
    """Rows of a stored table as dicts."""
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()
