"""Dropping redelivered copies of log events."""

from __future__ import annotations

from pyspark.sql import DataFrame


def first_delivery(df: DataFrame, id_col: str = "log_id") -> DataFrame:
    """One row per event id.

    A redelivered row is an exact copy of the first delivery, so any copy can
    stand for the event.  In batch this is a plain ``distinct``: a hash
    aggregate on the whole row that collapses copies map-side before the
    shuffle, so an id delivered many times does not overload one task.  On a
    stream the ids seen so far are kept in the state store.
    """
    if df.isStreaming:
        return df.dropDuplicates([id_col])
    return df.distinct()
