"""Order-dependent window helpers that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(pos)`` sends every row of a key to
one task. When a single document or url can hold a large share of all rows,
that task becomes the job. Both helpers here split each key into ranges of
the ordering column (``bucket``), solve the problem inside each range in
parallel, and fix up the range boundaries from a per-range summary that is
orders of magnitude smaller than the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Replace each null in ``value_cols`` by the nearest earlier non-null value.

    Earlier means smaller ``order_col`` within the same ``keys``; values never
    cross keys. Each column is filled independently. ``bucket`` must be
    monotone in ``order_col`` within a key (for instance ``order_col div n``).
    """
    keys = list(keys)
    d = df.withColumn(_BUCKET, bucket)
    local_w = (
        Window.partitionBy(*keys, _BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    local = d.select(
        *[c for c in d.columns if c not in value_cols],
        *[F.last(c, ignorenulls=True).over(local_w).alias(c) for c in value_cols],
    )
    # Last non-null value of each column in each bucket: the locally filled
    # value of the bucket's last row. Deriving it from ``local`` lets both
    # branches share one shuffle of the input.
    summary = local.groupBy(*keys, _BUCKET).agg(
        *[F.max_by(F.col(c), F.col(order_col)).alias(f"__last_{c}") for c in value_cols]
    )
    carry_w = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        _BUCKET,
        *[F.last(f"__last_{c}", ignorenulls=True).over(carry_w).alias(f"__carry_{c}") for c in value_cols],
    )
    filled = local.join(carry, [*keys, _BUCKET], "left")
    return filled.select(
        *[c for c in local.columns if c not in value_cols and c != _BUCKET],
        *[F.coalesce(F.col(c), F.col(f"__carry_{c}")).alias(c) for c in value_cols],
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    carry_cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Attach the values of the preceding row (in ``order_cols`` order) of each key.

    Adds ``prefix + c`` for every ``c`` in ``carry_cols``; null for the first
    row of a key. ``bucket`` must be monotone in the ordering within a key
    (for example the day of a timestamp).
    """
    keys, order_cols, carry_cols = list(keys), list(order_cols), list(carry_cols)
    d = df.withColumn(_BUCKET, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order_cols)
    local = d.select(
        "*",
        *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in carry_cols],
        (F.row_number().over(w) == 1).alias("__first_in_bucket"),
    )
    # Last row of every bucket, then the last row of the previous bucket
    # (taken from ``local`` so that both branches share one shuffle).
    fields = order_cols + [c for c in carry_cols if c not in order_cols]
    last = local.groupBy(*keys, _BUCKET).agg(F.max(F.struct(*fields)).alias("__last"))
    carry_w = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = last.select(*keys, _BUCKET, F.lag("__last").over(carry_w).alias("__carry"))
    joined = local.join(carry, [*keys, _BUCKET], "left")
    return joined.select(
        *[c for c in df.columns],
        *[
            F.when(F.col("__first_in_bucket"), F.col(f"__carry.{c}"))
            .otherwise(F.col(f"{prefix}{c}"))
            .alias(f"{prefix}{c}")
            for c in carry_cols
        ],
    )
