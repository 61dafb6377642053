"""Finding windows that occur more than once, without comparing every window.

Each text is cut into runs of windows that share their lowest-hashed short piece (see
``arrays.anchored_runs``). Most runs either occur nowhere else or are repeated as a whole, which
two aggregations settle. Only runs that share their piece with different runs, at the edges of
repeated passages, are opened, and their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.arrays import BYTE_SYMBOLS, Hashes, anchored_runs, chunks, word_arrays
from tidepool.llm.tables import saved


def byte_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[Hashes, np.ndarray]:
    """Hashes over the bytes of texts, and where each text starts."""
    return Hashes(BYTE_SYMBOLS[data]), offsets


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[Hashes, np.ndarray]:
    """Hashes over the words of texts, and each text's first word."""
    _, _, words, word_offsets = word_arrays(data, offsets)
    return Hashes(words), word_offsets


def window_runs(texts: DataFrame, symbols: Callable, window: int, gram: int) -> DataFrame:
    """The runs of all windows: doc_id, first window, number of windows, anchor and whole hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in chunks(batch["text"]):
                text, first, size, anchor, whole = anchored_runs(*symbols(data, offsets), window, gram)
                ids = batch["doc_id"].slice(a, b - a).take(pa.array(text))
                columns = [first.astype(np.int32), size.astype(np.int32), anchor.view(np.int64), whole.view(np.int64)]
                yield pa.record_batch([ids, *map(pa.array, columns)], ["doc_id", "first", "size", "anchor", "whole"])

    return texts.where("doc_id is not null").mapInArrow(cut, "doc_id long, first int, size int, anchor long, whole long")


def settled_and_open(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs repeated as a whole, and one of each different run whose anchor has several.

    Both as doc_id, first, size; the second also with its anchor, the first also with ``n_runs`` and ``first_doc``, the number of
    equal runs and the smallest id among them.
    """
    different = runs.groupBy("anchor", "whole").agg(
        F.min(F.struct("doc_id", "first", "size")).alias("run"), F.count("*").alias("n_runs")
    )
    different = saved(different, "different-runs")
    repeated = different.where("n_runs > 1").select("whole", "n_runs", F.col("run.doc_id").alias("first_doc"))
    settled = runs.join(repeated, "whole").select("doc_id", "first", "size", "n_runs", "first_doc")
    several = different.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    return settled, saved(different.join(several, "anchor").select("run.*", "anchor"), "open-runs")


def with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Each text with the array ``runs`` of its runs; null where it has none.

    A left join, also where texts without runs are of no use: all joins of one query then share
    a single shuffle of the texts.
    """
    by_text = runs.groupBy(F.col("doc_id").alias("run_id")).agg(F.collect_list(F.struct(*(c for c in runs.columns if c != "doc_id"))).alias("runs"))
    return texts.join(by_text, F.col("doc_id") == F.col("run_id"), "left").select("doc_id", "text", "runs")


def covered(runs: list[dict] | None, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window of ``runs``."""
    change = np.zeros(size + 1, np.int64)
    for run in runs or ():
        change[min(run["first"], size)] += 1
        change[min(run["first"] + run["size"] - 1 + window, size)] -= 1
    return np.cumsum(change)[:size] > 0
