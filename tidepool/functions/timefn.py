"""Event-time helpers on epoch milliseconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def window_start_ms(ms: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window ``[start, start + size)`` holding ``ms``."""
    return ms - F.pmod(ms - F.lit(offset_ms), F.lit(size_ms))


def sliding_starts_ms(ms: Column, size_ms: int, slide_ms: int) -> Column:
    """``array<bigint>`` of the starts of every sliding window holding ``ms``.

    Starts are multiples of ``slide_ms``; a row lies in ``ceil(size / slide)``
    or one fewer windows.
    """
    last = window_start_ms(ms, slide_ms)
    first = last - F.lit(((size_ms - 1) // slide_ms) * slide_ms)
    starts = F.sequence(first, last, F.lit(slide_ms).cast("bigint"))
    return F.filter(starts, lambda s: s + F.lit(size_ms) > ms)


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_day_of_ts(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int"))
