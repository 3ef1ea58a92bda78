"""Rules between the columns of an archive file: some determine others, some add up to others.

The search goes level by level, from one column to several. At each level the records are grouped by
the values of a set of columns, by refining the groups of a smaller set; records alone with their values
say nothing and are dropped on the way, which soon ends the search for sets that tell nearly all
records apart. Rules that a smaller set already gives are left out, so each level first
gets the rules of the levels below. A large file's sets are dealt over several tasks.

Rules hold with exceptions, and the exceptions are what a data team looks for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from decimal import Decimal
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchtab.operators.archive import NUMBER_TEXT
from pitchtab.session import cut_lineage

#: Columns that may together determine or add up to another.
MOST_COLUMNS = 3
#: A rule covers at least one in so many of a file's records, and at most one in so many of these breaks it.
COVERED, BROKEN = 2, 20
#: Records from which a file's search is split further.
RECORDS_PER_UNIT = 2_000

RULES = pa.schema(
    [
        ("season", pa.int32()),
        ("topic", pa.string()),
        ("kind", pa.string()),
        ("from_cols", pa.list_(pa.int32())),
        ("to_col", pa.int32()),
        ("n_covered", pa.int64()),
        ("broken_lines", pa.list_(pa.int32())),
    ]
)


class FileColumns:
    """A file's columns as codes of their texts and as exact whole numbers."""

    def __init__(self, lines: list[int], fields: list[list[str]]):
        self.lines = np.array(lines)
        columns = list(zip(*fields, strict=True))
        self.codes = [np.unique(np.array(c, object), return_inverse=True)[1].astype(np.int64) for c in columns]
        texts = [[Decimal(t) if re.match(NUMBER_TEXT.replace(r"\z", r"\Z"), t) else None for t in c] for c in columns]
        # All numbers of a file are scaled by its longest fraction, so that sums stay exact.
        scale = max((-d.as_tuple().exponent for c in texts for d in c if d is not None), default=0)
        whole = [[0 if d is None else int(d.scaleb(scale)) for d in c] for c in texts]
        largest = max((abs(v) for c in whole for v in c), default=0)
        self.numbers = np.array(whole, np.int64 if largest * (MOST_COLUMNS + 1) < 2**63 else object)
        self.is_number = np.array([[d is not None for d in c] for c in texts])

    def __len__(self) -> int:
        return len(self.codes)

    def enough(self, covered: int) -> bool:
        return covered > 0 and COVERED * covered >= len(self.lines)


def refine(rows: np.ndarray, groups: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups of rows by another column; rows left alone in their group are dropped."""
    key = groups * (codes.max(initial=0) + 1) + codes[rows]
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    kept = size[group] > 1
    return rows[kept], group[kept]


def exceptions(rows: np.ndarray, groups: np.ndarray, codes: np.ndarray) -> np.ndarray | None:
    """Rows without their group's commonest code (of equally common ones: the first to occur); None if too many."""
    width = codes.max(initial=0) + 1
    pairs, first, pair, size = np.unique(groups * width + codes[rows], return_index=True, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(np.diff(pairs // width, prepend=-1))
    if BROKEN * (len(rows) - np.maximum.reduceat(size, starts).sum()) > len(rows):
        return None
    best = np.lexsort((first, -size, pairs // width))[starts]
    return rows[~np.isin(pair, best)]


def _sets(file: FileColumns, leads: range, level: int) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray]]:
    """Sets of ``level`` columns, led by one of ``leads``, with the groups that their values make."""

    def extend(chosen: tuple[int, ...], rows: np.ndarray, groups: np.ndarray):
        if len(chosen) == level:
            yield chosen, rows, groups
            return
        for column in leads if not chosen else range(chosen[-1] + 1, len(file)):
            finer = refine(rows, groups, file.codes[column])
            if file.enough(len(finer[0])):
                yield from extend((*chosen, column), *finer)

    rows = np.arange(len(file.lines))
    if len(rows) > 1:
        yield from extend((), rows, np.zeros(len(rows), np.int64))


def _sums(file: FileColumns, leads: range, level: int) -> Iterator[tuple[tuple[int, ...], int, int, np.ndarray]]:
    """Sets of columns, the column they add up to, records covered, and those that break the rule."""
    common = [c for c in range(len(file)) if file.enough(int(file.is_number[c].sum()))]
    sets = [()] if level == 0 else (s for s in combinations(common, level) if s[0] in leads)
    for chosen in sets:
        own = list(chosen)
        covered = file.is_number & file.is_number[own].all(axis=0)
        wrong = covered & (file.numbers != file.numbers[own].sum(axis=0))
        n_covered, n_wrong = covered.sum(axis=1), wrong.sum(axis=1)
        for to in np.flatnonzero(BROKEN * n_wrong <= n_covered):
            if to not in chosen and file.enough(int(n_covered[to])):
                yield chosen, int(to), int(n_covered[to]), np.flatnonzero(wrong[to])


def rules_of_file(file: FileColumns, leads: range, level: int, known: set[tuple]) -> Iterator[tuple]:
    """Rules (kind, from_cols, to_col, n_covered, broken lines) from sets of ``level`` columns.

    ``known`` holds (kind, from_cols, to_col) of all smaller sets.
    """

    def is_new(kind: str, chosen: tuple[int, ...], to: int) -> bool:
        smaller = (s for size in range(len(chosen)) for s in combinations(chosen, size))
        return not any((kind, s, to) in known for s in smaller)

    for chosen, rows, groups in _sets(file, leads, level):
        for to in range(len(file)):
            if to not in chosen and is_new("determines", chosen, to):
                broken = exceptions(rows, groups, file.codes[to])
                if broken is not None:
                    yield "determines", chosen, to, len(rows), file.lines[broken]
    for chosen, to, covered, broken in _sums(file, leads, level):
        if is_new("sum", chosen, to):
            yield "sum", chosen, to, covered, file.lines[broken]


def _search(level: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                file = FileColumns([r["line_no"] for r in row["records"]], [r["fields"] for r in row["records"]])
                known = {(r["kind"], tuple(r["from_cols"]), r["to_col"]) for r in row["known"] or ()}
                # A column that is nearly constant, or nearly always 0, needs no other to tell it.
                known |= {(kind, chosen, to) for kind, chosen, to, *_ in rules_of_file(file, range(0), 0, set())}
                leads = range(row["unit"], len(file), row["units"])
                for rule in rules_of_file(file, leads, level, known):
                    found.append(dict(zip(RULES.names, (row["season"], row["topic"], *rule), strict=True)))
            yield pa.RecordBatch.from_pylist(found, RULES)

    return search


def column_rules(good: DataFrame) -> DataFrame:
    """Rules of each file: season, topic, kind, from_cols, to_col, n_covered, broken_lines.

    ``good`` holds the good records of one file per season and topic. Kind ``determines``: records with
    equal values in ``from_cols`` have equal values in ``to_col``; kind ``sum``: the numbers in ``from_cols``
    add up to that in ``to_col``. A file reaches its tasks whole, as it was one row to begin with.
    """
    spark = good.sparkSession
    files = good.groupBy("season", "topic").agg(F.array_sort(F.collect_list(F.struct("line_no", "fields"))).alias("records"))
    wanted = F.ceil(F.size("records") / RECORDS_PER_UNIT)
    units = files.withColumn("units", F.least(wanted, F.greatest(F.size(F.get("records", 0)["fields"]), F.lit(1))).cast("int"))
    units = units.withColumn("unit", F.explode(F.sequence(F.lit(0), F.col("units") - 1)))
    # Searching takes long and the files are small, so each unit may get a task of its own.
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    units = cut_lineage(units.repartition(tasks, "season", "topic", "unit"))
    schema = from_arrow_schema(RULES)
    rules = spark.createDataFrame([], schema)
    for level in range(1, MOST_COLUMNS + 1):
        known = rules.groupBy("season", "topic").agg(F.collect_list(F.struct("kind", "from_cols", "to_col")).alias("known"))
        # A file's rules are few, but its records may be many: only the rules may be broadcast.
        found = units.join(known, ["season", "topic"], "left").mapInArrow(_search(level), schema)
        rules = rules.unionByName(cut_lineage(found))
    return rules
