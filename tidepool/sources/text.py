"""Plain text files as lines, in batch or as a stream of files landing in a folder.

Only ``\\n`` ends a line, so carriage returns and other separators stay in
the line as written; empty lines are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value string``: one row per line of the files at ``path``."""
    return spark.read.option("lineSep", "\n").text(path)


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of text files as they land in ``folder``, as a stream."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
