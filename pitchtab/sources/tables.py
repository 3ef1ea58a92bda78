"""Readers for the stored inputs, each checked against its declared schema.

A reader compares the file's schema (from Parquet footers, no data read)
with the declaration and fails on any missing column or type change, so a
producer-side change never silently turns into nulls downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STAT_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

ROSTER_PAGES = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("tables", T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))),
    ]
)

DOC_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

ARCHIVE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

SCHEMAS = {
    "stat_pages": STAT_PAGES,
    "squad_pages": STAT_PAGES,
    "roster_pages": ROSTER_PAGES,
    "doc_files": DOC_FILES,
    "archive_files": ARCHIVE_FILES,
}


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields])
    return dt


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has every declared column with the declared type."""
    found = {f.name: _strip_nullability(f.dataType) for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != _strip_nullability(f.dataType):
            problems.append(f"{f.name}: expected {f.dataType.simpleString()}, found {found[f.name].simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored input table from ``base_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    return check_schema(df, SCHEMAS[name], name)


def stat_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stat_pages")


def squad_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches of pages that print a squad table beside the player table."""
    return read_table(spark, base_dir, "squad_pages")


def roster_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "roster_pages")


def doc_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "doc_files")


def archive_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_files")
