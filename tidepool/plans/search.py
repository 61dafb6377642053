"""A search index over the landed text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.words import line_words
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table


def index_words(lines: DataFrame) -> DataFrame:
    """(path, word, ``count``, ``files``, ``weight``) for every word of every file.

    ``weight`` is the count times the logarithm of all files over the files with the word. Words follow the word
    count's splitting rules; empty ones are left out. Counts are combined before each shuffle. A word of nearly every
    file has a row for each, which adaptive execution splits in the join.
    """
    words = line_words(lines.select("path", "value")).where(F.col("word") != "")
    counts = words.groupBy("path", "word").agg(F.count("*").alias("count"))
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    n_files = lines.agg(F.count_distinct("path")).first()[0]
    weight = F.col("count") * F.log(F.lit(float(n_files)) / F.col("files"))
    return counts.join(files, "word").select("path", "word", "count", "files", weight.alias("weight"))


def text_search_index_job(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Write the index of the landed text files to the new folder ``index_dir`` and return it.

    Files of the index cover ranges of words and are sorted by word, so ``look_up`` reads only those that can have it.
    """
    index_dir = index_dir or new_run_dir(spark, "text_search_index")
    index = index_words(read_table(spark, data_dir, "text_lines"))
    by_word = index.repartitionByRange("word", "path").sortWithinPartitions("word", "path")
    by_word.write.parquet(index_dir)
    return spark.read.schema(index.schema).parquet(index_dir)


def look_up(spark: SparkSession, index_dir: str, words: Sequence[str]) -> DataFrame:
    """(path, ``score``): files with any of ``words`` by the sum of their weights."""
    found = spark.read.parquet(index_dir).where(F.col("word").isin(*words))
    return found.groupBy("path").agg(F.sum("weight").alias("score"))


TEXT_SEARCH_INDEX_SQL = """
WITH t AS (SELECT path, unnest(string_split(rtrim(value, ' '), ' ')) AS word FROM text_lines),
c AS (SELECT path, word, count(*)::BIGINT AS count FROM t WHERE word <> '' GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS files,
       count * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM c
"""
