"""Fixed-size groups of consecutive records per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.sequence import ordered_scan


def pair_means(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Integer mean of each non-overlapping pair of a key's values, in order.

    Rows 1-2, 3-4, ... form pairs; a trailing single value emits nothing.  The
    mean truncates toward zero (``-7`` over two gives ``-3``) and is computed in
    decimal, so two large 64-bit values cannot overflow.  Returns the pair's
    second row with ``chunk_no`` (0-based) and ``average``.
    """
    scanned = ordered_scan(df, keys, order, lags={"_prev": (value, 1)}, position="_pos")
    second = scanned.where(F.col("_pos") % 2 == 1)
    return second.select(
        *df.columns,
        F.floor(F.col("_pos") / 2).cast("long").alias("chunk_no"),
        truncated_half(F.col("_prev"), F.col(value)).alias("average"),
    )


def truncated_half(a, b):
    """(a + b) / 2 truncated toward zero, exact for any two 64-bit values."""
    total = a.cast("decimal(20,0)") + b.cast("decimal(20,0)")
    halved = total / F.lit(2).cast("decimal(20,0)")
    return F.when(halved >= 0, F.floor(halved)).otherwise(F.ceil(halved)).cast("long")


def complete_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int) -> DataFrame:
    """Rows of each key in consecutive groups of ``size`` (``group_no`` from 0),
    keeping only complete groups; a final partial group is held back."""
    scanned = ordered_scan(df, keys, order, position="_pos", remaining="_rem")
    group = (F.col("_pos") / F.lit(size)).cast("long")
    total = F.col("_pos") + F.col("_rem") + 1
    return (
        scanned.withColumn("group_no", group)
        .where(total >= (F.col("group_no") + 1) * F.lit(size))
        .drop("_pos", "_rem")
    )
