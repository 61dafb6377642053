"""Word counts: totals, per-occurrence running totals and merged sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.tokens import token_rows
from tidepool.operators.sequence import ordered_scan


def word_counts(tokens: DataFrame, word: str = "word") -> DataFrame:
    """``word, count``: occurrences per distinct token (partial counts combine
    map-side, so frequent words do not skew the shuffle)."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def line_words(lines: DataFrame, value: str = "value", sep: str = " ") -> DataFrame:
    """One row per token of each line, with its 0-based ``pos``, as ``word``."""
    return token_rows(lines, value, sep, token="word", pos="pos")


def running_word_counts(tokens: DataFrame, order: list[str], word: str = "word") -> DataFrame:
    """Each occurrence with ``running_count``: occurrences of the same word at or
    before it in ``order``.  Frequent words are split across tasks."""
    return ordered_scan(tokens, [word], order, running={"running_count": ("count", None)})
