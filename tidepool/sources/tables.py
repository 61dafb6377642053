"""Readers for the landed event tables, each with a declared schema.

Schemas are fixed, never inferred: a job reads the columns it names, the scan
prunes the rest, and a file with a drifted type fails loudly instead of
changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "text_lines": "line_id bigint, path string, line_no int, value string",
    "login_log": "log_id bigint, user_id bigint, state string, ts_ms bigint, arrived_at timestamp",
    "pay_log": "log_id bigint, order_id bigint, state string, ts_ms bigint, arrived_at timestamp",
    "money_log": "log_id bigint, uid string, money double, ts_ms bigint, arrived_at timestamp",
    "user_actions": "seq bigint, user_id bigint, action string, ts_ms bigint, arrived_at timestamp",
    "action_rules": "rule_id bigint, first_action string, second_action string, valid_from_ms bigint",
    "topic_records": "topic string, part_no int, msg_offset bigint, kts timestamp, msg_key string, value string",
    "students": "student_id bigint, name string, age int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table (Parquet) under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a stream of files landing in ``data_dir``.

    ``<name>.parquet`` and ``<name>-<anything>.parquet`` are read, single files as well as
    folders of part files, and no table whose name only begins alike. New ones are picked up
    as they arrive; progress is tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet")
