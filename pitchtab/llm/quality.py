"""Text quality from compression: which labelled texts does a document resemble?

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A document is compressed with each, piece by piece, and the
difference of the compressed sizes, divided by the document's own size, says how
much closer it is to the good texts. A logistic curve fitted on labelled texts
that the dictionaries have not seen turns that difference into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 768
#: Added to a text's size before dividing, so that a few words decide little.
SMOOTHING_BYTES = 24
DICTIONARY_BYTES = 65_536
#: Labelled texts taken of each label for fitting, and pieces taken of each text.
TEXTS_PER_LABEL = 3_000
PIECES_PER_TEXT = 12


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _pieces(data: bytes) -> Iterator[bytes]:
    for at in range(0, len(data), PIECE_BYTES):
        yield data[at : at + PIECE_BYTES]


def build_dictionary(pieces: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary trained on ``pieces``; too few to train on serve as one themselves."""
    size = min(size, sum(map(len, pieces)) // 4)
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b"\0" * 8


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=1,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def size_difference(good: bytes, bad: bytes) -> Column:
    """A function of a text column: compressed size with the bad less that with the good
    dictionary, over the text's size. Positive for texts like the good ones, 0 for null or empty."""

    @F.arrow_udf("double")
    def difference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_good, by_bad = _compressor(good), _compressor(bad)
        for texts in batches:
            found = []
            for text in texts.cast(pa.large_binary()):
                data = text.as_py() or b""
                gain = sum(len(by_bad.compress(p)) - len(by_good.compress(p)) for p in _pieces(data))
                found.append(gain / (len(data) + SMOOTHING_BYTES))
            yield pa.array(found, pa.float64())

    return difference


def fit_curve(points: list[tuple[float, int]], steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through (difference, label), by Newton's method.

    Every point weighs the same, so a score is the share of good texts among those that differ
    as much. A small penalty on the slope keeps it finite when the labels separate; it never
    turns negative. Without points the curve is flat at 0.5.
    """
    scale = 0.02
    slope = intercept = 0.0
    w = 1 / max(len(points), 1)
    for _ in range(steps):
        g0 = g1 = 0.0
        h00 = h11 = 1e-6
        h01 = 0.0
        g1 -= 1e-3 * slope
        h11 += 1e-3
        for x, label in points:
            x = max(-10.0, min(10.0, x / scale))
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + intercept))))
            g0 += w * (label - p)
            g1 += w * (label - p) * x
            v = w * p * (1 - p)
            h00, h01, h11 = h00 + v, h01 + v * x, h11 + v * x * x
        det = h00 * h11 - h01 * h01
        if det <= 1e-15:
            break
        intercept += max(-2.0, min(2.0, (h11 * g0 - h01 * g1) / det))
        slope += max(-2.0, min(2.0, (h00 * g1 - h01 * g0) / det))
    return max(slope, 0.0) / scale, intercept


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    texts_per_label: int = TEXTS_PER_LABEL,
) -> QualityModel:
    """Fit the model on at most ``texts_per_label`` labelled texts of either label.

    ``labels`` holds ``id_col`` and ``label_col`` (1 good, 0 bad; other values and nulls are
    left out). The texts are chosen by a hash of their id, so reruns agree. Half of them feed
    the dictionaries, a few pieces each; the other half the curve. With labels of one kind
    only, or none, every text scores about alike.
    """
    mark = F.xxhash64(F.lit("quality"), F.col(id_col).cast("string"))
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"), mark.alias("__mark"))
    chosen = None
    for label in (0, 1):
        part = known.where((F.col("__label") == label) & F.col("__id").isNotNull()).orderBy("__mark", "__id").limit(texts_per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    # Two bounded lists of ids: small enough to send to every task at any corpus size.
    sample = (
        documents.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
        .join(F.broadcast(chosen), "__id")
        .where(F.length("__text") > 0)
    )

    @F.arrow_udf("array<binary>")
    def some_pieces(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.large_binary()):
            all_pieces = list(_pieces(text.as_py()))
            out.append(all_pieces[:: max(1, math.ceil(len(all_pieces) / PIECES_PER_TEXT))])
        return pa.array(out, pa.list_(pa.binary()))

    feeds_dictionary = F.pmod(F.col("__mark"), F.lit(2)) == 0
    pieces: dict[int, list] = {0: [], 1: []}
    for row in sample.where(feeds_dictionary).select("__mark", "__label", some_pieces("__text").alias("pieces")).collect():
        pieces[row["__label"]].append((row["__mark"], [bytes(p) for p in row["pieces"]]))
    good, bad = (
        build_dictionary([p for _, own in sorted(pieces[label]) for p in own]) for label in (1, 0)
    )
    difference = size_difference(good, bad)
    points = sample.where(~feeds_dictionary).select(difference("__text").alias("x"), "__label").collect()
    slope, intercept = fit_curve(sorted((row["x"], row["__label"]) for row in points))
    return QualityModel(good, bad, slope, intercept)


def score_quality(df: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, from 0 (like the bad texts) to 1 (like the good ones).

    Whole texts are read. Null and empty texts get the score of no difference; equal texts get
    equal scores; a column already named ``score_col`` is replaced.
    """
    x = size_difference(model.good, model.bad)(F.col(text_col))
    return df.withColumn(score_col, 1 / (1 + F.exp(-(F.lit(model.slope) * x + F.lit(model.intercept)))))
