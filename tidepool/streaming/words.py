"""Continuously updated word counts over file lines and the words topic.

The streaming plans are the batch plans on a streaming DataFrame: tokenize,
then a keyed count kept in the state store and emitted in update mode (one row
per changed word per micro-batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.words import line_words, word_counts
from tidepool.sources.topics import topic_records_of, topic_words


def line_word_totals(lines: DataFrame) -> DataFrame:
    """``word, count`` totals over a stream of text lines."""
    return word_counts(line_words(lines.select("value")))


def topic_word_totals(records: DataFrame) -> DataFrame:
    """``word, count`` totals over the comma-separated words of a topic."""
    return word_counts(topic_words(topic_records_of(records, "words").select("value")))


def topic_word_hourly(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Word counts per one-hour tumbling window of message append time.

    With ``watermark`` None no message is ever dropped as late and window
    state is kept for good; a delay such as ``"1 day"`` bounds the state.
    """
    words = topic_words(topic_records_of(records, "words").select("kts", "value"))
    if watermark:
        words = words.withWatermark("kts", watermark)
    counted = words.groupBy(F.window("kts", "1 hour").alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
