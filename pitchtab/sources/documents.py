"""Roster documents from a folder: find them by name and decode them into pages.

``document_files`` lists a folder (not recursively) with Spark's
``binaryFile`` source, keeping files whose name matches a glob.
``decode_pages`` fans each document out to numbered pages with text and
tables, calling a decoder inside the tasks (``mapInArrow``). The decoder is
a function ``bytes -> iterable of (text, tables)``; ``pdf_decoder`` uses
pdfplumber when it is installed on the executors.

The output has the ``roster_pages`` layout, so the roster job runs on it
unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtab.sources.tables import ROSTER_PAGES

Decoder = Callable[[bytes], Iterable[tuple[str | None, list]]]

_PAGES_ARROW = pa.schema(
    [
        pa.field("doc_id", pa.string()),
        pa.field("file_name", pa.string()),
        pa.field("page_no", pa.int32()),
        pa.field("text", pa.string()),
        pa.field("tables", pa.list_(pa.list_(pa.list_(pa.string())))),
    ]
)


def document_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Files directly under ``folder`` whose name matches ``glob``: doc_id, file_name, content."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    name = F.url_decode(F.substring_index("path", "/", -1))
    return files.select(F.col("path").alias("doc_id"), name.alias("file_name"), "content")


def decode_pages(docs: DataFrame, decoder: Decoder) -> DataFrame:
    """One row per decoded page: doc_id, file_name, page_no (from 1), text, tables."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, name, content in zip(
                batch.column("doc_id").to_pylist(), batch.column("file_name").to_pylist(), batch.column("content").to_pylist()
            ):
                for page_no, (text, tables) in enumerate(decoder(content), start=1):
                    rows.append({"doc_id": doc_id, "file_name": name, "page_no": page_no, "text": text, "tables": tables})
            yield pa.RecordBatch.from_pylist(rows, schema=_PAGES_ARROW)

    return docs.select("doc_id", "file_name", "content").mapInArrow(decode, ROSTER_PAGES)


def pdf_decoder(content: bytes) -> Iterator[tuple[str | None, list]]:
    """Pages of a PDF with pdfplumber: page text and extracted tables."""
    try:
        import io

        import pdfplumber
    except ImportError as exc:
        raise RuntimeError("pdf_decoder needs pdfplumber installed on the executors") from exc
    with pdfplumber.open(io.BytesIO(content)) as pdf:
        for page in pdf.pages:
            yield page.extract_text(), page.extract_tables()


def json_decoder(content: bytes) -> Iterator[tuple[str | None, list]]:
    """Pages stored as JSON: a list of ``{"text": ..., "tables": ...}`` objects."""
    for page in json.loads(content.decode("utf-8")):
        yield page.get("text"), page.get("tables") or []
