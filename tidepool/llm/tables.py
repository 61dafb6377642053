"""Landed text tables and shared intermediate tables for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import new_run_dir


def landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a landing folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and Spark knows the
    table's true size when it chooses between a broadcast and a shuffle join.
    """
    path = new_run_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(table: DataFrame, max_rows: int) -> DataFrame:
    """``table``, to be broadcast in joins if it has at most ``max_rows`` rows, else shuffled.

    For saved tables of short rows; the check counts them.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
