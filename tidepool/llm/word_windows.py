"""Removing word windows that an earlier document already has.

Rabin-Karp hashes of every window of ``window`` words are counted in Spark. A word goes when a
window over it also stands in a document with a smaller id; the windows of one document merge
into maximal removal intervals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.arrays import chunks
from tidepool.llm.repeats import covered, settled_and_open, window_runs, with_runs, word_hashes
from tidepool.llm.tables import landed, saved

WINDOW = 50
#: Words of the short piece by which windows find each other.
GRAM = 10


def window_hashes(texts: DataFrame, window: int) -> DataFrame:
    """(hash, doc_id, first) of every window in the ``runs`` of each text."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["runs"].is_valid())
            for a, b, data, offsets in chunks(batch["text"]):
                hashes, starts = word_hashes(data, offsets)
                each, runs = hashes.each(window), batch["runs"].slice(a, b - a).to_pylist()
                spans = [(i, r["first"], r["size"]) for i, own in enumerate(runs) for r in own]
                text, first, size = np.array(spans, np.int64).reshape(-1, 3).T
                nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                text, at = np.repeat(text, size), np.repeat(first, size) + nth
                inside = starts[text] + at + window <= starts[text + 1]
                text, at = text[inside], at[inside]
                ids = batch["doc_id"].slice(a, b - a).take(pa.array(text))
                found = pa.array(each[starts[text] + at].view(np.int64))
                yield pa.record_batch([found, ids, pa.array(at.astype(np.int32))], ["hash", "doc_id", "first"])

    return texts.mapInArrow(expand, "hash long, doc_id long, first int")


def words_gone(texts: pa.Array, runs: list[list[dict]], window: int) -> Iterator[np.ndarray]:
    """Which words of each text lie in a window that equals one in its ``runs``.

    Of equal runs in one document only the first was compared with other documents, so its
    windows are looked up in the whole text.
    """
    for a, b, data, offsets in chunks(texts):
        hashes, starts = word_hashes(data, offsets)
        each = hashes.each(window)
        for own, start, end in zip(runs[a:b], starts[:-1], starts[1:]):
            here = each[start : max(start, end - window + 1)]
            equal = np.isin(here, here[covered(own, 1, len(here))])
            change = np.zeros(end - start + 1, np.int64)
            change[: len(here)] += equal
            change[window : window + len(here)] -= equal
            yield np.cumsum(change)[:-1] > 0


def keep_first_windows(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Each row of ``docs`` without the words that an earlier document has in a window.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (digest of the kept words joined
    by one space) and ``kept_text``. Windows are judged on the input. Null and empty texts have
    no words, and texts of fewer than ``window`` words keep all. Rows without an id are kept whole
    and remove nothing. Rows that share an id count as copies of one document, which lose
    nothing to each other. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = saved(window_runs(texts, word_hashes, window, gram), "word-runs")
    settled, opened = settled_and_open(runs)
    windows = window_hashes(with_runs(texts, opened), window)
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    single = windows.join(earliest, "hash").where("doc_id > first_doc").select("doc_id", "first", F.lit(1).alias("size"))
    removed = settled.where("doc_id > first_doc").select("doc_id", "first", "size").unionByName(single)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, judged = [], batch.filter(batch["runs"].is_valid())
            found = words_gone(judged["text"], judged["runs"].to_pylist(), window)
            for text, own in zip(batch["text"].to_pylist(), batch["runs"].is_valid().to_pylist()):
                words = (text or "").encode().split()
                gone = next(found) if own else np.zeros(len(words), bool)
                kept = b" ".join(w for w, g in zip(words, gone) if not g) if own else b" ".join(words)
                rows.append((len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))] if rows else [[]] * 4
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    return with_runs(texts, removed).mapInArrow(keep, schema)


def document_first_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed document keeps when word windows of earlier ones are removed."""
    return keep_first_windows(landed(spark, data_dir, "documents")).drop("kept_text")
