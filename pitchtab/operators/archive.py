"""The season statistics archive: CSV files read back into one long table.

Each archive file is one row holding the whole file text. A small per-file
step splits it into records (``functions.csv_records``); from there on the
archive is an ordinary table: one row per record (with the file's header
alongside) or per field. Quarantine flags, typing, version choice and all
summaries are column expressions, aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from pitchtab.functions.csv_records import split_records

# Archive file names: four-digit season, underscore, topic, ".csv".
FILE_PATTERN = r"(?s)^([0-9]{4})_(.+)\.csv\z"
# A numeric field, unchanged: optional sign, digits with an optional fraction, or a fraction.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"

RECORDS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)
_RECORDS_ARROW = pa.schema(
    [
        pa.field("path", pa.string()),
        pa.field("season", pa.int32()),
        pa.field("topic", pa.string()),
        pa.field("saved_at", pa.timestamp("us")),
        pa.field("line_no", pa.int32()),
        pa.field("fields", pa.list_(pa.string())),
        pa.field("header", pa.list_(pa.string())),
    ]
)


#: What every record carries of its file.
_OF_FILE = ["path", "season", "topic", "saved_at"]


def archive_files(files: DataFrame) -> DataFrame:
    """Files named ``<season>_<topic>.csv``, with season and topic from the name."""
    return files.where(F.col("file_name").rlike(FILE_PATTERN)).select(
        "path",
        "file_name",
        "saved_at",
        "content",
        F.regexp_extract("file_name", FILE_PATTERN, 1).cast("int").alias("season"),
        F.regexp_extract("file_name", FILE_PATTERN, 2).alias("topic"),
    )


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {name: [] for name in _RECORDS_ARROW.names}
        files = batch.select(_OF_FILE).to_pylist()
        for file, content in zip(files, batch.column("content").to_pylist(), strict=True):
            records = split_records(content or "")
            if not records:
                continue
            header = records[0]
            for i, rec in enumerate(records[1:], start=1):
                for name, value in file.items():
                    out[name].append(value)
                out["line_no"].append(i)
                out["fields"].append(rec)
                out["header"].append(header)
        yield pa.RecordBatch.from_pydict(out, schema=_RECORDS_ARROW)


def records(named: DataFrame) -> DataFrame:
    """One row per data record: path, season, topic, saved_at, line_no, fields, header.

    Fields are raw text ('' for an empty field).
    """
    return named.select(*_OF_FILE, "content").mapInArrow(_split, RECORDS)


def headers(named: DataFrame) -> DataFrame:
    """The header of each file, also of one without records: season, topic, header. Empty files have none."""
    fields = pa.schema([_RECORDS_ARROW.field(name) for name in ("season", "topic", "header")])

    def first_record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{**file, "header": next(iter(split_records(file["content"] or "")), None)} for file in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist([f for f in found if f["header"]], fields)

    return named.select("season", "topic", "content").mapInArrow(first_record, from_arrow_schema(fields))


def long_table(recs: DataFrame) -> DataFrame:
    """One row per field: path, season, topic, line_no, col_idx, column_name, value."""
    return recs.select(
        "path", "season", "topic", "line_no", "header", F.posexplode("fields").alias("col_idx", "v")
    ).select(
        "path",
        "season",
        "topic",
        "line_no",
        F.col("col_idx").cast("int"),
        F.get(F.col("header"), F.col("col_idx")).alias("column_name"),
        F.when(F.col("v") == "", F.lit(None).cast("string")).otherwise(F.col("v")).alias("value"),
    )


def flag(recs: DataFrame) -> DataFrame:
    """Add ``reason``: ``header_repeat``, ``field_count`` or null for a good record."""
    return recs.withColumn(
        "reason",
        F.when(F.col("fields") == F.col("header"), F.lit("header_repeat")).when(
            F.size("fields") != F.size("header"), F.lit("field_count")
        ),
    )


def bad_lines(recs: DataFrame) -> DataFrame:
    return flag(recs).where(F.col("reason").isNotNull()).select(
        "path",
        "line_no",
        F.size("fields").cast("int").alias("n_fields"),
        F.size("header").cast("int").alias("n_header_fields"),
        "reason",
    )


def good_records(recs: DataFrame) -> DataFrame:
    return flag(recs).where(F.col("reason").isNull()).drop("reason")


def as_number(v: Column) -> Column:
    """The decimal value of a numeric field (``-0.00`` stays -0.0); null otherwise."""
    return F.when(v.rlike(NUMBER_TEXT), v.try_cast("double"))


def typed_cells(good: DataFrame) -> DataFrame:
    cells = long_table(good)
    return cells.select(
        "path", "season", "topic", "line_no", "col_idx", "column_name", as_number(F.col("value")).alias("value_double")
    ).where(F.col("value_double").isNotNull())


def latest_versions(named: DataFrame) -> DataFrame:
    """Newest file per (season, topic): greatest saved_at, ties to the greatest path."""
    return named.groupBy("season", "topic").agg(
        F.max(F.struct("saved_at", "path")).alias("latest"), F.count(F.lit(1)).alias("n_versions")
    ).select("season", "topic", F.col("latest.path").alias("path"), F.col("latest.saved_at").alias("saved_at"), "n_versions")


def only_latest(named: DataFrame) -> DataFrame:
    """The latest file of each (season, topic), chosen before any text is split."""
    return named.join(latest_versions(named).select("path"), "path", "left_semi")


def _first_index(header: Column, pred) -> Column:
    pos = F.array_position(F.transform(header, pred), True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def with_roles(recs: DataFrame) -> DataFrame:
    """Add player and squad values (first header containing the word, any case)."""
    p_idx = _first_index(F.col("header"), lambda h: F.lower(h).contains("player"))
    s_idx = _first_index(F.col("header"), lambda h: F.lower(h).contains("squad"))

    def value(idx: Column) -> Column:
        v = F.get(F.col("fields"), idx)
        return F.when(v == "", F.lit(None).cast("string")).otherwise(v)

    return recs.withColumn("player", value(p_idx)).withColumn("squad", value(s_idx))


def column_value(recs: DataFrame, header_name: str, alias: str) -> DataFrame:
    """Add the field under the first column headed exactly ``header_name``."""
    idx = _first_index(F.col("header"), lambda h: h == header_name)
    v = F.get(F.col("fields"), idx)
    return recs.withColumn(alias, F.when(v == "", F.lit(None).cast("string")).otherwise(v)).withColumn(
        f"has_{alias}", idx.isNotNull()
    )


def multi_club_players(latest_good: DataFrame) -> DataFrame:
    r = with_roles(latest_good).where(F.col("player").isNotNull() & F.col("squad").isNotNull())
    distinct = r.select("season", "topic", "player", "squad").distinct()
    return (
        distinct.groupBy("season", "topic", "player")
        .agg(F.count(F.lit(1)).alias("n_squads"), F.array_sort(F.collect_list("squad")).alias("squads"))
        .where(F.col("n_squads") >= 2)
    )


def squad_counts(latest_good: DataFrame) -> DataFrame:
    r = with_roles(latest_good)
    return r.groupBy("season").agg(
        F.count_distinct("squad").alias("n_squads"),
        F.count_distinct("player").alias("n_players"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def player_count_approx(good: DataFrame, rsd: float = 0.01) -> DataFrame:
    r = with_roles(good).where(F.col("player").isNotNull())
    return r.groupBy("season").agg(F.approx_count_distinct("player", rsd).alias("n_players_approx"))


def numeric_profile(latest_good: DataFrame) -> DataFrame:
    cells = long_table(latest_good).withColumn("num", as_number(F.col("value")))
    return cells.groupBy("season", "topic", "col_idx").agg(
        F.first("column_name").alias("column_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count("num").alias("n_numeric"),
        F.min("num").alias("min_value"),
        F.max("num").alias("max_value"),
        F.avg("num").alias("mean_value"),
    )


def minutes_leaders(latest_good: DataFrame, k: int = 10) -> DataFrame:
    r = column_value(with_roles(latest_good), "Min", "min_text").where(F.col("has_min_text"))
    r = r.withColumn("minutes", as_number(F.col("min_text"))).where(F.col("minutes").isNotNull())
    w = Window.partitionBy("season", "topic").orderBy(
        F.col("minutes").desc(), F.col("player").asc_nulls_first(), F.col("line_no").asc()
    )
    return (
        r.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("season", "topic", "rank", "player", "squad", "minutes")
    )


def value_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("value_double", [0.5, 0.9], accuracy)
    return typed.groupBy("topic", "column_name").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "topic", "column_name", "n_values", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90")
    )


def standard_by_player(latest_good: DataFrame, topic: str = "Standard") -> DataFrame:
    """Per (season text, player) of the latest ``topic`` file: rows, squads, sum of ``90s``.

    Pre-aggregated so that joining roster records never multiplies rows.
    """
    r = column_value(with_roles(latest_good.where(F.col("topic") == topic)), "90s", "nineties_text")
    r = r.withColumn("nineties", as_number(F.col("nineties_text"))).where(F.col("player").isNotNull())
    return r.groupBy(F.col("season").cast("string").alias("season"), F.col("player").alias("name")).agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.array_sort(F.collect_set("squad")).alias("squads"),
        F.sum("nineties").alias("sum_90s"),
    )
