"""Compare a set of queries with every row of a table, in blocks that tasks hold in memory.

Rows and queries are dealt into blocks by a hash of their ids, and each pair of a row block and a
query block makes one task's work. A hot key can't fill a block, as blocks ignore everything but ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema


def _block(id_col: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), id_col), F.lit(blocks)).cast("int")


def _all(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def compare_in_blocks(
    rows: DataFrame,
    queries: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    found: pa.Schema,
    row_id: str,
    query_id: str,
    most_rows: int,
    most_queries: int,
) -> DataFrame:
    """``compare(rows, queries)`` for every pair of blocks, of about ``most_rows`` and ``most_queries`` at most.

    Both tables should be stored, as they are counted first. ``compare`` should reduce its block to the few
    best rows of each query, as a table of schema ``found``; it never sees an empty block. Small tables
    are cut finer, so that all cores take part; the result must not depend on how rows are dealt.
    """
    n_rows, n_queries = rows.count(), queries.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(math.ceil(n_rows / most_rows), min(2 * cores, math.ceil(n_rows / 256)), 1)
    query_blocks = max(math.ceil(n_queries / most_queries), 1)
    left = rows.select(_block(row_id, row_blocks).alias("row_block"), _all(query_blocks).alias("query_block"), *rows.columns)
    # Columns of the queries get other names on the way, as both tables may stem from one.
    names = queries.columns
    renamed = [F.col(c).alias(f"asking_{c}") for c in names]
    right = queries.select(_all(row_blocks).alias("row_block"), _block(query_id, query_blocks).alias("query_block"), *renamed)

    def work(own: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(own) or not len(asking):
            return found.empty_table()
        return compare(own, asking.select([f"asking_{c}" for c in names]).rename_columns(names))

    keys = ("row_block", "query_block")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(work, from_arrow_schema(found))
