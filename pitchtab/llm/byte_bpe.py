"""Byte-level BPE token ids of whole texts, and back.

A split pattern cuts a text into pre-tokens, which are encoded one by one; so a text can be cut at
any pre-token boundary and its parts encoded apart. Long texts are cut into overlapping chunks that
tasks pre-tokenise in parallel. Where two neighbours agree on a boundary in their overlap,
they have fallen into step, and the text is cut there.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points of a chunk, and of its overlap with the next.
CHUNK, OVERLAP = 65_536, 1_024
#: A boundary this close to a chunk's end may be due to the end itself.
LOOKAHEAD = 8


def read_ranks(path: str) -> bytes:
    """Contents of a rank file: a line ``<token in base64> <rank>`` for each token."""
    with open(path, "rb") as file:
        return file.read()


def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's contents; made once in each task."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def token_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of each token, by id; far smaller than an encoding."""
    lines = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
    table = [b""] * (lines[-1][0] + 1 if lines else 0)
    for rank, token in lines:
        table[rank] = token
    return table


def token_ids(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Ids of each text as little-endian unsigned 32-bit integers; none for null or empty text."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = encoding(ranks, pattern)
        for texts in batches:
            ids = (np.array(codec.encode_ordinary(t.as_py() or ""), "<u4").tobytes() for t in texts)
            yield pa.array(ids, pa.binary())

    return encode(text)


def decoded_bytes(ids: Column, ranks: bytes) -> Column:
    """The bytes that packed ids stand for, token after token."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(ranks)
        for packed in batches:
            yield pa.array((b"".join(map(table.__getitem__, np.frombuffer(p.as_py() or b"", "<u4"))) for p in packed), pa.binary())

    return decode(ids)


def _boundaries(chunk: Column, pattern: str, size: int, overlap: int) -> Column:
    """Starts of pre-tokens in a chunk's first ``overlap`` code points, and in those after ``size``."""

    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def find(chunks: pa.Array) -> pa.Array:
        compiled = regex.compile(pattern)
        out = []
        for text in chunks.to_pylist():
            starts = [m.start() for m in compiled.finditer(text)]
            sure = [at for at in starts if at <= len(text) - LOOKAHEAD]
            out.append({"head": [at for at in sure if at < overlap], "tail": [at - size for at in sure if at >= size]})
        return pa.array(out, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return find(chunk)


def _encode_long(texts: DataFrame, ranks: bytes, pattern: str, size: int, overlap: int) -> DataFrame:
    """``key`` and ``ids`` of each distinct text in (``key``, ``text``)."""
    texts = texts.dropDuplicates(["key"])
    chunks = texts.select(
        "key", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / size).cast("int"))).alias("no")
    ).select("key", "no", F.substr("text", F.col("no") * size + 1, F.lit(size + overlap)).alias("chunk"))
    chunks = chunks.repartition("key", "no").withColumn("starts", _boundaries(F.col("chunk"), pattern, size, overlap))
    in_text = Window.partitionBy("key").orderBy("no")
    whole = Window.partitionBy("key")
    cuts = chunks.select(
        "key",
        "no",
        F.array_min(F.array_intersect("starts.tail", F.lead("starts.head").over(in_text))).alias("cut"),
        F.max("no").over(whole).alias("last"),
    )
    # Neighbours that never fall into step (a pre-token longer than the overlap) leave the text in one piece.
    cuts = cuts.groupBy("key").agg(
        F.sort_array(F.collect_list(F.when(F.col("no") < F.col("last"), (F.col("no") + 1) * size + F.col("cut")))).alias("cuts"),
        F.max("last").alias("last"),
    )
    at = F.when(F.size("cuts") == F.col("last"), F.col("cuts")).otherwise(F.array().cast("array<int>"))
    pieces = (
        texts.join(cuts.select("key", at.alias("cuts")), "key")
        .select(
            "key",
            "text",
            F.posexplode(
                F.zip_with(
                    F.concat(F.array(F.lit(0)), "cuts"),
                    F.concat("cuts", F.array(F.length("text"))),
                    lambda start, end: F.struct(start.alias("start"), end.alias("end")),
                )
            ).alias("no", "piece"),
        )
        .select("key", "no", F.substr("text", F.col("piece.start") + 1, F.col("piece.end") - F.col("piece.start")).alias("piece"))
        .repartition("key", "no")
        .select("key", "no", token_ids(F.col("piece"), ranks, pattern).alias("ids"))
    )
    parts = pieces.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("no", "ids"))).alias("parts"))
    return parts.select(
        "key", F.aggregate("parts", F.lit(b"").cast("binary"), lambda done, part: F.concat(done, part["ids"])).alias("ids")
    )


def encode_texts(
    df: DataFrame,
    ranks: bytes,
    text_col: str = "text",
    ids_col: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """``df`` with ``ids_col``: the ids of the whole text, packed as little-endian unsigned 32-bit integers.

    Special tokens have no meaning: their strings are ordinary text. Null and empty texts have no
    ids. Texts of up to ``chunk`` code points are encoded where they are read; longer ones are
    spread over tasks chunk by chunk, equal texts once. A column named ``ids_col`` is replaced.
    """
    own = [c for c in df.columns if c.lower() != ids_col.lower()]
    is_long = F.coalesce(F.length(text_col) > chunk, F.lit(False))
    short = df.where(~is_long).select(*own, token_ids(F.col(text_col), ranks, pattern).alias(ids_col))
    long = df.where(is_long).select(*own, F.sha2(F.col(text_col), 256).alias("__key"))
    ids = _encode_long(
        df.where(is_long).select(F.sha2(F.col(text_col), 256).alias("key"), F.col(text_col).alias("text")), ranks, pattern, chunk, overlap
    )
    ids = ids.select(F.col("key").alias("__key"), F.col("ids").alias(ids_col))
    return short.unionByName(long.join(ids, "__key").select(*own, ids_col))


def decode_ids(df: DataFrame, ranks: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``df`` with ``bytes_col``: the UTF-8 bytes of the text that ``ids_col`` was encoded from."""
    return df.withColumn(bytes_col, decoded_bytes(F.col(ids_col), ranks))
