"""Starting streaming queries and keeping their results.

A job either runs continuously on a processing-time trigger or, with no
trigger, processes everything available and stops (``availableNow``).
Progress and state live in the checkpoint folder, so a stopped job resumes
where it left off without counting anything twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint.  With ``trigger`` None, process all
    available input, wait until done and return the stopped query."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()


class RunningJob(NamedTuple):
    """A job that keeps running: its query, to watch or stop it, and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]


def run_job(writer: DataStreamWriter, checkpoint: str, trigger: str | None,
            read: Callable[[], DataFrame]) -> DataFrame | RunningJob:
    """Start ``writer``; return what ``read`` gives once all input is processed, or the running job."""
    query = start(writer, checkpoint, trigger)
    return read() if trigger is None else RunningJob(query, read)


def batch_folder_writer(out_dir: str):
    """``foreachBatch`` function writing each micro-batch to its own folder.

    A retried batch overwrites its folder, so every batch lands exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def read_output(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """A job's output (Parquet by default), or no rows if it has written none yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All rows written by ``batch_folder_writer`` (with their ``batch_id``)."""
    return read_output(spark, out_dir, f"{schema}, batch_id bigint")


def latest_by_key(spark: SparkSession, out_dir: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The current value of each key from an update-mode output log: the row
    written by the latest batch that changed the key."""
    rows = read_batches(spark, out_dir, schema)
    cols = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*keys, "_r.*")


class UpdateLog:
    """The output of an update-mode aggregation, kept readable on long runs.

    Each micro-batch's changed rows land in ``updates/batch_id=N``; every
    ``compact_every`` batches the current value of every key is written as
    ``snapshots/upto=N``.  Reading takes the latest snapshot plus only the
    newer batch folders (partition pruning), so reads do not grow with the
    number of batches.  Retried batches overwrite their folders.
    """

    def __init__(self, root: str, schema: str, keys: Sequence[str], compact_every: int = 100):
        self.root = root
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/updates/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            current = self._current(batch.sparkSession, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{self.root}/snapshots/upto={batch_id}")

    def _last_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        snaps = read_output(spark, f"{self.root}/snapshots", f"{self.schema}, upto bigint")
        if upto is not None:
            snaps = snaps.where(F.col("upto") < upto)
        return snaps.agg(F.max("upto")).first()[0]

    def _current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        snap = self._last_snapshot(spark, upto)
        rows = read_batches(spark, f"{self.root}/updates", self.schema)
        if snap is not None:
            rows = rows.where(F.col("batch_id") > snap)
            base = read_output(spark, f"{self.root}/snapshots/upto={snap}", self.schema)
            rows = rows.unionByName(base.withColumn("batch_id", F.lit(snap).cast("long")))
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
        cols = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
        return latest.select(*self.keys, "_r.*")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current value of every key."""
        return self._current(spark)
