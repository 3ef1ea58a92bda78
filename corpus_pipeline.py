"""The training-data pipeline: from stored documents to token ids.

Each stage takes the session, the documents that the stage before it kept and the folder of the
stored tables, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtab.llm import byte_bpe, mixing, near_duplicates, personal_data, quality
from pitchtab.llm.queries import HELD_OUT, LEAST_QUALITY, RANK_FILE
from pitchtab.session import run_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that compress like the texts labelled bad."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(f"NOT ({HELD_OUT})")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels), score_col="__score")
    return scored.where(F.col("__score") >= LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put ``[EMAIL]``, ``[PHONE]`` and the like in place of personal data."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and draw documents until each source has its share of all words."""
    mixed = mixing.mix_sources(docs.withColumn("__row", F.struct(docs.columns)).select("__row", "doc_id", "source", "text"))
    return mixed.select("__row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("__row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers, in place of its text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = byte_bpe.encode_texts(docs, ranks)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop("text")


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result to the shared folder for the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out_dir = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
