"""Named queries over stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtab.llm import (
    byte_bpe,
    licenses,
    mixing,
    near_duplicates,
    order_minhash,
    page_text,
    personal_data,
    quality,
    ranked_search,
    secret_scan,
    sharding,
    vector_search,
)
from pitchtab.llm.spans import count_kind, span_list

#: Documents scoring below this are rejected.
LEAST_QUALITY = 0.3
#: One document in five is never learned from, so that the scores can be judged on it.
HELD_OUT = "pmod(crc32(cast(doc_id AS string)), 5) = 0"


SHARDS = 8
#: Bytes of text sent to a Python worker at a time, where two workers run per task.
TEXT_BATCH = 4 * 1024 * 1024
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's text by its likeness to texts labelled good and bad."""
    documents = read(spark, tables_dir, "documents")
    model = quality.fit_quality(documents, read(spark, tables_dir, "labels").where(f"NOT ({HELD_OUT})"))
    return quality.score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.expr(HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near copies that it belongs to."""
    return near_duplicates.group_near_duplicates(read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into shards at random; row counts differ by one at most."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(documents, SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests.

    ``tokenizer_dir`` holds the rank file; by default the folder that TOKENIZER_DIR names.
    Sets the session's Arrow batches to ``TEXT_BATCH`` bytes, as encoding and decoding hold batches at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH)
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = byte_bpe.encode_texts(read(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_ids(encoded.drop("text"), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def edit_likeness(documents: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with those of an edited and of an unrelated text.

    ``documents`` holds ``doc_id``, ``text`` and its ``fingerprint``, ``edited``, and another text's ``next_fingerprint``.
    """
    marked = documents.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        order_minhash.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        "next_fingerprint",
    )
    return marked.select(
        *[c for c in marked.columns if c != "next_fingerprint"],
        order_minhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        order_minhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    found = personal_data.find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("personal", lambda s: s["kind"].isin(*personal_data.KINDS))
    return found.select(
        "doc_id",
        *[
            count_kind(F.col("personal"), kind).alias(f"n_{kind}")
            for kind in personal_data.KINDS
        ],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("personal")).alias("spans"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names or quotes, and where its license phrases stand."""
    found = licenses.find_licenses(read(spark, tables_dir, "documents").select("doc_id", "text"))
    named = F.array_sort(F.array_distinct("phrases.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("phrases", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min("phrases.first").alias("first_word"),
        F.array_max("phrases.last").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, "notices")), ",").alias("labels"),
        "score",
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and where they stand."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.LEARNED)
    return found.select(
        "doc_id",
        *[count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, by inner product."""
    return vector_search.search(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share the most telling terms with each benchmark item."""
    return ranked_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = page_text.extract(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
