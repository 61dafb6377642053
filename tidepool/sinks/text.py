"""Delimited text output.

Values are written as-is, never quoted: a word holds no space, so ``word
count`` lines split back unambiguously on their last space.  Lines end in
``\\n`` only, so carriage returns inside words survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = " ", mode: str = "errorifexists") -> None:
    """Write each row as its columns joined by ``sep``, no header, no quoting.

    Null columns are written as empty text.  The output is a folder of part
    files written in parallel; readers take the whole folder.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def write_word_counts(counts: DataFrame, path: str) -> None:
    write_delimited(counts.select("word", "count"), path, " ")


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word count`` lines back as ``word string, count bigint``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    pattern = r"(?s)^(.*) ([0-9]+)\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("count"),
    )
