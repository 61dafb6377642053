"""Word-count jobs over landed text lines and the words topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.words import line_words, running_word_counts, word_counts
from tidepool.session import new_run_dir
from tidepool.sinks.text import read_word_counts, write_word_counts
from tidepool.sources.tables import read_table
from tidepool.sources.topics import topic_records_of, topic_words

# Tokens of a line under the word-count splitting rules, in DuckDB.
_LINE_TOKENS = """
  CASE WHEN value = '' THEN ['']
       WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(value, ' '), ' ') END
"""
_COMMA_TOKENS = """
  CASE WHEN value = '' THEN ['']
       WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(value, ','), ',') END
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_LINE_TOKENS}) AS word FROM text_lines)
GROUP BY word
"""

LINE_TOKENS_SQL = f"""
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INT AS pos, unnest(toks) AS token
FROM (SELECT line_id, {_LINE_TOKENS} AS toks FROM text_lines)
"""

WORD_RUNNING_TRACE_SQL = f"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING)::BIGINT AS running_count
FROM ({LINE_TOKENS_SQL.replace('AS token', 'AS word')})
"""

TOPIC_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_COMMA_TOKENS}) AS word FROM topic_records WHERE topic = 'words' AND value IS NOT NULL)
GROUP BY word
"""

MERGED_WORD_COUNT_SQL = f"""
WITH f AS (SELECT unnest({_LINE_TOKENS}) AS word, 1 AS src FROM text_lines),
     t AS (SELECT unnest({_COMMA_TOKENS}) AS word, 2 AS src FROM topic_records WHERE topic = 'words' AND value IS NOT NULL),
     u AS (SELECT * FROM f UNION ALL SELECT * FROM t)
SELECT word,
       count(*) FILTER (WHERE src = 1)::BIGINT AS file_count,
       count(*) FILTER (WHERE src = 2)::BIGINT AS topic_count,
       count(*)::BIGINT AS count
FROM u GROUP BY word
"""


def word_count_batch(lines: DataFrame) -> DataFrame:
    """``word, count`` over all lines, split on single spaces."""
    return word_counts(line_words(lines))


def word_count_batch_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the words of the landed lines and write them as ``word count`` text.

    The result is written one line per word, space-separated with no header,
    and the returned rows are read back from that file.
    """
    out_dir = out_dir or new_run_dir(spark, "word_count_batch_job")
    counts = word_count_batch(read_table(spark, data_dir, "text_lines"))
    write_word_counts(counts, out_dir)
    return read_word_counts(spark, out_dir)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's tokens with their 0-based positions."""
    words = line_words(read_table(spark, data_dir, "text_lines").select("line_id", "value"))
    return words.select("line_id", "pos", F.col("word").alias("token"))


def word_running_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with the running total of that word, in line order."""
    words = line_words(read_table(spark, data_dir, "text_lines").select("line_id", "value"))
    traced = running_word_counts(words, ["line_id", "pos"])
    return traced.select("line_id", "pos", "word", "running_count")


def merged_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over text lines and the words topic, mapped to one shape first."""
    files = line_words(read_table(spark, data_dir, "text_lines").select("value")).select(
        "word", F.lit(1).alias("f"), F.lit(0).alias("t")
    )
    topic = topic_words(topic_records_of(read_table(spark, data_dir, "topic_records"), "words")).select(
        "word", F.lit(0).alias("f"), F.lit(1).alias("t")
    )
    merged = files.unionByName(topic).groupBy("word").agg(
        F.sum("f").cast("long").alias("file_count"), F.sum("t").cast("long").alias("topic_count")
    )
    return merged.withColumn("count", F.col("file_count") + F.col("topic_count"))
