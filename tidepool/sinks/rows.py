"""Handing every row of a stream to user code.

``hand_rows`` calls a user-supplied function with each row, in the tasks that hold the rows;
nothing passes through the driver. What the function returns is written through Spark's own
file layer, so any folder that Spark can reach will do.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Functions here run on executors; ship them with the job rather than
# requiring the package to be installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def json_line(row: dict) -> str:
    """A row as one line of JSON."""
    return json.dumps(row, ensure_ascii=False, default=str)


def hand_rows(handle: Callable[[dict], str], folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that calls ``handle`` for every row and keeps the lines it returns.

    The lines of a micro-batch lie in a folder of their own, which a retry writes anew, so
    every row lands once. ``handle`` itself may see a row again when a task is retried.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([handle(row) for row in batch.to_pylist()], pa.string())], ["value"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.mapInArrow(lines, "value string").write.mode("overwrite").text(f"{folder}/batch_id={batch_id}")

    return write
