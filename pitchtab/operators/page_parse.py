"""The one Python pass over stored statistics pages.

Each distinct page body is read once: re-fetches of a url often return the
same bytes, so fetches are keyed by the SHA-256 of their html and only one
copy per key is sent to Python. Which copy is settled on narrow columns, so a
page's html crosses one shuffle, to the task that reads it. The pass runs in ``mapInArrow`` (Arrow
batches in and out, no per-row serialisation) and emits, per body key, the
page text, its tables and its header tooltips as nested columns. Where every
fetch needs an answer, a page takes the list of its fetches through the pass, so
that what was read is dealt to them without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchtab.functions.html_doc import read_page

TABLE = T.StructType(
    [
        T.StructField("n_header_rows", T.IntegerType()),
        T.StructField("n_rows", T.IntegerType()),
        T.StructField("n_cols", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)
TIP = T.StructType(
    [
        T.StructField("abbrev", T.StringType()),
        T.StructField("raw_label", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)
PARSED = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("tables", T.ArrayType(TABLE)),
        T.StructField("oversized", T.BooleanType()),
        T.StructField("tips", T.ArrayType(TIP)),
    ]
)

_ARROW = pa.schema(
    [
        pa.field("text", pa.large_string()),
        pa.field(
            "tables",
            pa.list_(
                pa.struct(
                    [
                        pa.field("n_header_rows", pa.int32()),
                        pa.field("n_rows", pa.int32()),
                        pa.field("n_cols", pa.int32()),
                        pa.field("header", pa.list_(pa.list_(pa.string()))),
                        pa.field("rows", pa.list_(pa.list_(pa.string()))),
                    ]
                )
            ),
        ),
        pa.field("oversized", pa.bool_()),
        pa.field(
            "tips",
            pa.list_(
                pa.struct(
                    [pa.field("abbrev", pa.string()), pa.field("raw_label", pa.string()), pa.field("label", pa.string())]
                )
            ),
        ),
    ]
)

# Pages per output batch; pages are large, so batches stay small.
_BATCH = 16
#: A page body is read once for so many fetches, about.
SHARED_BY = 64


def body_key(html) -> F.Column:
    """Content key of a page body (SHA-256 of its text)."""
    return F.unhex(F.sha2(html, 256))


def mentions_table(html) -> F.Column:
    """Whether a page body has a table tag, in letters of either case.

    Most pages have one in small letters, which shows without making a lower-cased copy of the page.
    """
    html = F.col(html) if isinstance(html, str) else html
    return html.contains("<table") | F.lower(html).contains("<table")


def usable_fetches(pages: DataFrame) -> DataFrame:
    """Fetches that carry a page body, with its content key."""
    return pages.where(F.col("html").isNotNull() & (F.col("html") != "")).withColumn(
        "body_key", body_key(F.col("html"))
    )


def _read_batches(batches: Iterator[pa.RecordBatch], with_tables: bool, with_tips: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH):
            some = batch.slice(at, _BATCH)
            # One page at a time becomes a Python string.
            pages = [read_page(html.as_py(), with_tables, with_tips) for html in some.column("html")]
            pages = pa.RecordBatch.from_pylist(pages, schema=_ARROW)
            keys = some.column("body_key")
            yield pa.RecordBatch.from_arrays([keys, *pages.columns], schema=pa.schema([pa.field("body_key", keys.type), *_ARROW]))


def parse_partitions(spark: SparkSession) -> int:
    """Tasks for the Python pass: as many as a shuffle has, and at least four per core.

    The count is explicit so adaptive execution does not merge the parse
    into a few tasks because its input rows look small to the shuffle.
    """
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _read(fetches: DataFrame, chosen: DataFrame, with_tables: bool = True, with_tips: bool = True) -> DataFrame:
    """Read the pages of the ``chosen`` fetches: ``body_key`` as given there, and what ``PARSED`` lists."""
    n = parse_partitions(fetches.sparkSession)
    bodies = fetches.select("fetch_id", "html").repartition(n, "fetch_id").join(chosen.hint("shuffle_hash"), "fetch_id")
    columns = T.StructType([chosen.schema["body_key"], *PARSED])
    return bodies.select("body_key", "html").mapInArrow(lambda batches: _read_batches(batches, with_tables, with_tips), columns)


def parse_bodies(fetches: DataFrame, keys: DataFrame | None = None, with_tables: bool = True) -> DataFrame:
    """Read every distinct page body once: ``body_key, text, tables, oversized, tips``.

    ``fetches`` must carry ``fetch_id``, which identifies a fetch, ``body_key`` and
    ``html`` (see ``usable_fetches``). One fetch speaks for each body. It is chosen
    from ``fetch_keys``, or from ``keys`` if these are stored already, and the
    join that finds its html also spreads the parse over the tasks. Without
    ``with_tables`` only text and tooltips are read.
    """
    chosen = (fetch_keys(fetches) if keys is None else keys).groupBy("body_key").agg(F.min("fetch_id").alias("fetch_id"))
    return _read(fetches, chosen, with_tables)


def parse_shared(fetches: DataFrame, keys: DataFrame, with_tables: bool = True, with_tips: bool = True) -> DataFrame:
    """Like ``parse_bodies``, with the fetches that carry a body as its ``body_key``; ``per_fetch`` deals results to them.

    Of a body with very many fetches there are several rows, each for about ``SHARED_BY`` of them, so that no
    row and no task gets them all. Without ``with_tables`` or ``with_tips``, tables or tooltips are not read.
    """
    counts = keys.groupBy("body_key").agg(F.ceil(F.count(F.lit(1)) / SHARED_BY).alias("parts"))
    part = F.pmod(F.xxhash64("fetch_id"), "parts").alias("part")
    groups = keys.join(counts.hint("merge"), "body_key").groupBy("body_key", part).agg(F.collect_list("fetch_id").alias("fetches"))
    chosen = groups.select(F.array_min("fetches").alias("fetch_id"), F.col("fetches").alias("body_key"))
    return _read(fetches, chosen, with_tables, with_tips)


def per_fetch(per_body: DataFrame) -> DataFrame:
    """Results of ``parse_shared`` pages for each of their fetches, ``fetch_id`` first."""
    return per_body.select(F.explode("body_key").alias("fetch_id"), *[c for c in per_body.columns if c != "body_key"])


def fetch_keys(fetches: DataFrame) -> DataFrame:
    """The narrow fetch-to-body mapping used to fan results back out."""
    return fetches.select("fetch_id", "body_key")


def fan_out(keys: DataFrame, per_body: DataFrame) -> DataFrame:
    """Results of each body for every fetch that carries it.

    Parsed tables can be much larger than the pages that Spark estimates them by, so they are never broadcast.
    """
    return keys.join(per_body.hint("merge"), "body_key", "inner")
