"""Time and count windows over keyed events.

Windows are typed columns (start and end in epoch milliseconds), not display
strings.  Tumbling and sliding windows are grouped aggregations whose partial
aggregates combine map-side; each group is one key's rows within one bounded
window.  Session and count windows need each row's neighbours in order and use
the ordered scan, so a busy key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.timefn import sliding_starts_ms, window_start_ms
from tidepool.operators.sequence import ordered_scan, ordered_scans


def tumbling(df: DataFrame, keys: Sequence[str], ms: str, size_ms: int, aggs: Sequence[Column],
             start: str = "window_start_ms") -> DataFrame:
    """Aggregates per key and epoch-aligned window ``[start, start + size)``."""
    return df.groupBy(*keys, window_start_ms(F.col(ms), size_ms).alias(start)).agg(*aggs)


def ordered_values(order: Sequence[str], value: str) -> Column:
    """Aggregate: the group's ``value`` in ``order``, nulls kept as elements."""
    rows = F.collect_list(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    return F.transform(F.array_sort(rows), lambda r: r["_v"])


def sliding(df: DataFrame, keys: Sequence[str], ms: str, size_ms: int, slide_ms: int, value: str,
            order: Sequence[str]) -> DataFrame:
    """Per key and sliding window: ``window_start_ms``, ``window_end_ms``, ``n``
    and ``values``, the window's ``value`` in ``order``.

    Each row is copied into the ``ceil(size / slide)`` windows holding it.
    """
    exploded = df.select(*keys, *order, value, F.explode(sliding_starts_ms(F.col(ms), size_ms, slide_ms)).alias("window_start_ms"))
    grouped = exploded.groupBy(*keys, "window_start_ms").agg(
        F.count(F.lit(1)).alias("n"), ordered_values(order, value).alias("values")
    )
    return grouped.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))


def session_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, gap_ms: int,
                    name: str = "session_no") -> DataFrame:
    """Number each key's sessions: a new one starts at the first row and at every
    row more than ``gap_ms`` after the row before it (``order`` must rise with ``ts``).

    Two ordered passes over the same key blocks (the previous time, then a
    running count of session starts), sharing one shuffle.
    """

    def flag_starts(d: DataFrame) -> DataFrame:
        gap = F.col(ts) - F.col("_prev_ts") > F.lit(gap_ms)
        return d.withColumn("_new", F.when(F.col("_prev_ts").isNull() | gap, 1).otherwise(0))

    out = ordered_scans(
        df, keys, order,
        [(None, {"lags": {"_prev_ts": (ts, 1)}}), (flag_starts, {"running": {name: ("sum", "_new")}})],
    )
    return out.drop("_prev_ts", "_new")


def sessions(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, gap_ms: int,
             aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per session: ``session_start_ms`` (first ``ts``), ``session_end_ms``
    (last ``ts`` plus the gap), ``n`` and any extra aggregates."""
    numbered = session_numbers(df, keys, order, ts, gap_ms)
    return numbered.groupBy(*keys, "session_no").agg(
        F.min(ts).alias("session_start_ms"),
        (F.max(ts) + F.lit(gap_ms)).alias("session_end_ms"),
        F.count(F.lit(1)).alias("n"),
        *aggs,
    )


def count_window(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, size: int,
                 name: str = "values") -> DataFrame:
    """On every row, the key's last ``size`` values up to and including it,
    oldest first, with ``n`` (1 to ``size``); nulls are kept as elements."""
    lags = {f"_lag{k}": (value, k) for k in range(1, size)}
    scanned = ordered_scan(df, keys, order, lags=lags, position="_pos")
    arr = F.array(*[F.col(f"_lag{k}") for k in range(size - 1, 0, -1)], F.col(value))
    n = F.least(F.col("_pos") + 1, F.lit(size)).cast("int")
    return (
        scanned.withColumn("n", n)
        .withColumn(name, F.slice(arr, F.lit(size) - F.col("n") + 1, F.col("n")))
        .drop("_pos", *lags)
    )
