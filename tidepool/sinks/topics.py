"""Writing messages to a topic, such as rows as CSV values.

Columns bind to CSV fields by position.  With a Kafka bootstrap address the
messages go to the cluster (needs the spark-sql-kafka package); otherwise they
are appended to a folder holding the topic in the record shape of
``tidepool.sources.topics`` (part_no, msg_offset, kts, msg_key, value), which
``read_topic_folder`` reads back from the earliest offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import encode_csv
from tidepool.streaming.runner import read_output


def csv_messages(df: DataFrame) -> DataFrame:
    """One message per row: ``value`` = the row's columns as one CSV record."""
    return df.select(encode_csv(*[F.col(c) for c in df.columns]).alias("value"))


def write_topic(messages: DataFrame, topic: str, bootstrap: str | None = None, folder: str | None = None) -> None:
    """Append ``messages`` (a ``value`` column, optional ``key``) to ``topic``."""
    key = F.col("key") if "key" in messages.columns else F.lit(None)
    if bootstrap:
        messages.select(key.cast("string").alias("key"), F.col("value").cast("string")).write.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap
        ).option("topic", topic).save()
        return
    if not folder:
        raise ValueError("give a Kafka bootstrap address or a topic folder")
    _records(messages, topic, key, 0).write.mode("append").parquet(folder)


def _records(messages: DataFrame, topic: str, key: Column, first_offset: int) -> DataFrame:
    return messages.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("part_no"),
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("msg_offset"),
        F.current_timestamp().alias("kts"),
        key.cast("string").alias("msg_key"),
        F.col("value").cast("string"),
    )


# Offsets of a micro-batch begin here times its number; they rise with gaps.
BATCH_OFFSETS = 1 << 50


def topic_batch_writer(topic: str, folder: str):
    """``foreachBatch`` function that appends each micro-batch of ``key, value`` messages to a topic folder.

    A retried batch replaces its messages, so each stands in the topic once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        records = _records(batch, topic, F.col("key"), BATCH_OFFSETS * batch_id)
        records.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


def read_topic_folder(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Records of ``topic`` from a topic folder, from the earliest offset."""
    schema = "topic string, part_no int, msg_offset bigint, kts timestamp, msg_key string, value string"
    records = read_output(spark, folder, schema)
    return records.where(F.col("topic") == topic).select(*[c.split()[0] for c in schema.split(", ")])
