"""What each of five text filters removes, in every order in which they can run.

A document that fails some of the filters survives exactly those sets of filters that leave them
out. Its 32-bit word has one bit for each of the 32 sets. Adding up the words bit by bit gives the
survivors of every set, and with them any order: a step removes what the set before it leaves and
the set after it does not. The words are added with carry-save adders, which take three words of
one weight to a sum and a carry, so no document is counted bit by bit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import landed, saved

#: Short, repetitive, shouting, marked up, and a copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
CAPITALS, SYMBOLS, CONTINUED = bytes(range(65, 91)), b"#$%&*|", bytes(range(0x80, 0xC0))
COPY = 1 << FILTERS.index("E")
SETS = np.arange(1 << len(FILTERS))
#: The word of a document by the set of filters that it fails: one bit for each set without them.
SURVIVED = np.array([sum(1 << int(s) for s in SETS if s & failed == 0) for failed in SETS], np.uint32)
#: Labels that a kept document can have, as bits.
GOOD, TOXIC = 1, 2


def failed_filters(text: bytes) -> int:
    """The set of filters that a text fails by itself, as bits."""
    words = text.split()  # at the six ASCII spaces
    count = lambda chars: len(text) - len(text.translate(None, chars))
    checks = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * count(CAPITALS) > MAX_CAPITALS_PERCENT * (len(text) - count(CONTINUED)),
        count(SYMBOLS) > 0,
    )
    return sum(1 << i for i, fails in enumerate(checks) if fails)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many 32-bit words have each bit."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate((a ^ b ^ c, words[3 * third :]))
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def judged_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, part, digest, failed) for every row: its source, its text's hash and the filters that it fails by itself."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch["text"]]
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            failed = pa.array(map(failed_filters, texts), pa.int32())
            yield pa.record_batch([batch["doc_id"], batch["part"], digests, failed], ["doc_id", "part", "digest", "failed"])

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"doc_id {id_type}, part string, digest binary, failed int")


def survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, label, ``counts``): documents that survive each of the 32 sets. A part can have several rows for a label."""
    judged = saved(judged_documents(docs), "judged-documents")
    # Looked up by id, which is even however many copies a text has.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    flag = lambda column, bit: F.max(F.when(F.col(column) == 1, bit).otherwise(0))
    labelled = labels.groupBy("doc_id").agg((flag("quality", GOOD) + flag("toxic", TOXIC)).alias("label")).where("label > 0")
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), COPY).otherwise(0)
    rows = judged.join(first, ["doc_id", "digest"], "left").join(labelled, "doc_id", "left").select(
        "part", F.coalesce("label", F.lit(0)).alias("label"), (F.col("failed") + copy).alias("failed")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            group = parts.indices.to_numpy() * 4 + batch["label"].to_numpy()
            order = np.argsort(group, kind="stable")
            words = SURVIVED[batch["failed"].to_numpy()[order]]
            groups, starts = np.unique(group[order], return_index=True)
            counts = [bit_counts(w) for w in np.split(words, starts[1:])] if len(groups) else []
            columns = [parts.dictionary.take(pa.array(groups // 4)), pa.array(groups % 4, pa.int32()), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["part", "label", "counts"])

    return rows.mapInArrow(count, "part string, label int, counts array<long>")


def order_report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every step of every order, for rows of (part, all, good, toxic) with the survivors of each set."""
    n = len(FILTERS)
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(FILTERS[j] for j in order), step, i, before, before | 1 << i))
            before |= 1 << i
    names, numbers, filters, before, after = (np.array(column) for column in zip(*steps))
    every = SETS[-1]
    for parts in batches:
        for part in parts.itertuples(index=False):
            left, good, toxic = np.array(part.all), np.array(part.good), np.array(part.toxic)
            removed = left[before] - left[after]
            by_filter = np.zeros(n, np.int64)  # over all orders: each set before a filter comes with all orders of it and of the rest
            for i in range(n):
                for s in SETS[SETS & 1 << i == 0]:
                    size = int(s).bit_count()
                    by_filter[i] += factorial(size) * factorial(n - 1 - size) * (left[s] - left[s | 1 << i])
            alone = 1 << filters
            yield pd.DataFrame({
                "part": part.part, "filter_order": names, "step": numbers, "kept": left[after], "removed": removed,
                "redundant": left[0] - left[alone] - removed, "unique_fails": left[every & ~alone] - left[every],
                "good_lost": good[before] - good[after], "toxic_lost": toxic[before] - toxic[after], "shapley": by_filter[filters],
            })


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of all 120 orders, for every source (``part``) of ``docs``.

    ``kept`` and ``removed`` count documents after and at the step; ``redundant`` ones fail its filter but went
    earlier; ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are the removed ones with these
    labels, and ``shapley`` is what the filter removes over all orders.

    Null texts and sources count as empty. Repeated rows count each time and are no copies of each other, since
    neither has the smaller id; a row without an id is no copy and has no label. A document has a label if any row
    of ``labels`` gives it. Other columns are not read, and an empty table gives no rows.
    """
    sums = survivors(docs, labels).select("part", "label", F.posexplode("counts").alias("set", "n"))
    having = lambda bit: F.sum(F.when(F.col("label").bitwiseAND(bit) > 0, F.col("n")).otherwise(0))
    sums = sums.groupBy("part", "set").agg(F.sum("n").alias("all"), having(GOOD).alias("good"), having(TOXIC).alias("toxic"))
    # 32 rows for each part.
    parts = sums.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("set", "all", "good", "toxic"))).alias("sets"))
    return parts.select("part", "sets.all", "sets.good", "sets.toxic").mapInPandas(
        order_report,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five filters over every landed document, by source."""
    return audit_filters(landed(spark, data_dir, "documents"), landed(spark, data_dir, "labels"))
