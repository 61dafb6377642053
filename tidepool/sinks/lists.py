"""The list a key-value store holds after lines are pushed onto it, newest first.

Pushing each line onto the head of one list (LPUSH) in line order leaves the
newest line at index 0.  ``list_layout`` computes that list in Spark: a line's
index is the number of lines after it, found with the ordered scan, so no task
or driver holds the whole list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.sequence import ordered_scan


def list_layout(lines: DataFrame, key: str, order: str, value: str = "value") -> DataFrame:
    """``list_key, list_index, <order>, <value>``: index 0 holds the greatest ``order``.

    Nothing is deduplicated, trimmed or dropped; the row count equals the input's.
    """
    scanned = ordered_scan(lines.select(order, value), [], [order], remaining="list_index")
    return scanned.select(F.lit(key).alias("list_key"), "list_index", order, value)
