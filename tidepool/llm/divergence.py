"""How far the sources of a language differ in their words.

The words are counted as an index is built in a single pass. Each task keeps the postings of one
block of documents in memory until a stated size, then writes them as a run sorted by term. The
runs of each hash shard are merged with a heap into frequencies.

A pair of sources is compared over all terms that the language keeps, yet few terms stand in both.
What a source has with terms that the other one lacks depends on their counts alone, so it follows
from how often each count occurs. Only the terms that two sources share are read one by one, as
corrections to that sum.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import landed, saved

#: Letters and all bytes of non-ASCII characters are parts of terms; A-Z is lowered.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of text whose postings are built in memory at once, before they are written as a run. A longer text is alone.
BLOCK_BYTES = 24_000_000
#: Postings of a shard that are held as separate runs before they are merged.
HELD_POSTINGS = 1_000_000
SHARDS_PER_PARTITION = 4
#: Pairs of postings that are corrected at once.
PAIRS_AT_ONCE = 2_000_000

Posting = tuple[bytes, str, int, int]  # term, source, occurrences, documents
RUN_FIELDS = ("terms", "sources", "counts", "docs")


def sorted_run(texts: list[tuple[str, str, bytes]], shards: int) -> pa.RecordBatch:
    """The postings of a block of (lang, source, text), as one row for each language and shard, sorted by term and source."""
    groups = sorted({text[:2] for text in texts})
    langs = sorted({lang for lang, _ in groups})
    number = {group: i for i, group in enumerate(groups)}
    words = pc.ascii_split_whitespace(pa.array([text.translate(TERM_BYTES) for *_, text in texts]).cast(pa.string()))
    terms, doc = words.flatten(), pc.list_parent_indices(words)
    filled = pc.greater(pc.binary_length(terms), 0)
    terms, doc = terms.filter(filled).dictionary_encode(), doc.filter(filled).to_numpy()
    order = pc.sort_indices(terms.dictionary)
    different = terms.dictionary.take(order).cast(pa.binary())
    size = max(1, len(different))
    rank = np.empty(size, np.int64)
    rank[order.to_numpy()] = np.arange(len(different))
    # Occurrences in each document, then those and the documents of each group.
    keys, counts = np.unique(doc * size + rank[terms.indices.to_numpy()], return_counts=True)
    doc, term = np.divmod(keys, size)
    keys = np.array([number[text[:2]] for text in texts])[doc] * size + term
    order = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[order], return_index=True)
    counts = np.add.reduceat(counts[order], starts) if len(starts) else counts
    n_docs = np.diff(np.append(starts, len(order)))
    group, term = np.divmod(keys, size)
    lang = np.array([langs.index(lang) for lang, _ in groups])[group]
    shard = np.array([zlib.crc32(t) % shards for t in different.to_pylist()], np.int64)[term]
    order = np.lexsort((group, term, shard, lang))
    lang, shard = lang[order], shard[order]
    starts = np.flatnonzero(np.diff(lang * shards + shard, prepend=-1))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    columns = [different.take(pa.array(term[order])), pa.array([s for _, s in groups]).take(pa.array(group[order]))]
    columns += [pa.array(counts[order], pa.int64()), pa.array(n_docs[order], pa.int64())]
    return pa.record_batch(
        [pa.array(langs).take(pa.array(lang[starts])), pa.array(shard[starts], pa.int32()), *(pa.ListArray.from_arrays(offsets, c) for c in columns)],
        ["lang", "shard", *RUN_FIELDS],
    )


def merged(runs: list[list[Posting]]) -> list[Posting]:
    """Sorted runs as one, with equal terms of a source added up."""
    done: list[Posting] = []
    last, count, docs = None, 0, 0
    for term, source, n, n_docs in heapq.merge(*runs):
        if (term, source) == last:
            count, docs = count + n, docs + n_docs
            continue
        if last is not None:
            done.append((*last, count, docs))
        last, count, docs = (term, source), n, n_docs
    return [*done, (*last, count, docs)] if last is not None else done


def index_blocks(docs: DataFrame, shards: int, block_bytes: int) -> DataFrame:
    """Term-sorted runs of postings, at least one for each task, language and shard."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("lang", "source", "text"))):
                block.append(tuple(value.as_py() for value in row))
                size += len(block[-1][2])
                if size >= block_bytes:
                    yield sorted_run(block, shards)
                    block, size = [], 0
        if block:
            yield sorted_run(block, shards)

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        index, "lang string, shard int, terms array<binary>, sources array<string>, counts array<long>, docs array<long>"
    )


def merge_runs(runs: DataFrame, min_docs: int, held_postings: int = HELD_POSTINGS) -> DataFrame:
    """(lang, term, source, ``n``, ``n_lang``, ``first``) for terms in at least ``min_docs`` documents of a language.

    ``n_lang`` counts the term in the whole language; ``first`` marks one row of each term.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((batch["lang"][i].as_py(), batch["shard"][i].as_py(), batch, i) for batch in batches for i in range(len(batch)))
        for (lang, _), shard in groupby(rows, key=itemgetter(0, 1)):
            runs: list[list[Posting]] = []
            held, limit = 0, held_postings
            for *_, batch, i in shard:
                runs.append(list(zip(*(batch[c][i].values.to_pylist() for c in RUN_FIELDS))))
                held += len(runs[-1])
                if held > limit:  # what is left grows with the different terms, not with the number of runs
                    runs = [merged(runs)]
                    held = len(runs[0])
                    limit = 2 * max(held, held_postings)
            kept: list[tuple[bytes, str, int, int, bool]] = []
            for term, postings in groupby(merged(runs), key=itemgetter(0)):
                found = list(postings)
                if sum(p[3] for p in found) >= min_docs:
                    total = sum(p[2] for p in found)
                    kept += [(term, source, count, total, i == 0) for i, (_, source, count, _) in enumerate(found)]
            if kept:
                types = (pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*kept), types)]
                yield pa.record_batch([pa.array([lang] * len(kept)), *columns], ["lang", "term", "source", "n", "n_lang", "first"])

    # A stated number of partitions, since merging takes longer than the size of the runs suggests.
    partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_shard = runs.repartition(partitions, "lang", "shard").sortWithinPartitions("lang", "shard")
    merged_terms = by_shard.mapInArrow(merge, "lang string, term binary, source string, n long, n_lang long, first boolean")
    return merged_terms.withColumn("term", F.col("term").cast("string"))


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + the smoothed share of a term in billionths; null for a language without terms."""
    whole = F.nullif(total + n_terms, F.lit(0))
    rest, done = count + 1, F.lit(0).cast("long")
    for _ in range(3):  # three of the nine digits at a time, so that no product overflows
        done = done * 1000 + F.call_function("div", rest * 1000, whole)
        rest = rest * 1000 % whole
    return done + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shared_term_corrections(known: DataFrame) -> DataFrame:
    """(lang, source, item, ``value``): what terms in both sources add to the sum that takes each for absent in one.

    ``known`` has the share ``p`` of each term in a source, and ``p_absent``, what it would be there without occurrences.
    """

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = lambda p, q: (p - q) ** 2 // q
        for batch in batches:
            langs, lists = batch["lang"].dictionary_encode(), batch["shares"]
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten()
            sources = flat.field("source").dictionary_encode()
            code, p, p0 = (a.to_numpy(zero_copy_only=False) for a in (sources.indices, flat.field("p"), flat.field("p_absent")))
            lang = np.repeat(langs.indices.to_numpy(), sizes).astype(np.int64)
            first, partners = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)
            pairs = np.cumsum(partners)
            start = 0
            while start < len(p):
                done = pairs[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(pairs, done + PAIRS_AT_ONCE, side="right")))
                a = np.repeat(np.arange(start, end), partners[start:end])
                b = np.arange(len(a)) - np.repeat(pairs[start:end] - partners[start:end] - done, partners[start:end]) + first[a]
                a, b = a[a != b], b[a != b]
                value = apart(p[a], p[b]) - apart(p[a], p0[b]) - apart(p0[a], p[b]) + apart(p0[a], p0[b])
                keys, place = np.unique((lang[a] * len(sources.dictionary) + code[a]) * len(sources.dictionary) + code[b], return_inverse=True)
                sums = np.zeros(len(keys), np.int64)
                np.add.at(sums, place, value)
                group, item = np.divmod(keys, len(sources.dictionary))
                group, source = np.divmod(group, len(sources.dictionary))
                columns = [langs.dictionary.take(pa.array(group)), *(sources.dictionary.take(pa.array(c)) for c in (source, item)), pa.array(sums)]
                yield pa.record_batch(columns, ["lang", "source", "item", "value"])
                start = end

    shares = known.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "p_absent")).alias("shares"))
    return shares.where(F.size("shares") > 1).select("lang", "shares").mapInArrow(
        correct, "lang string, source string, item string, value long"
    )


def pair_distances(known: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, ``value``) for every two sources of a language."""
    counted = known.groupBy("lang", "source", "p", "p_absent").agg(F.count("*").alias("terms"))
    present = counted.groupBy("lang", "source").agg(F.sum("terms").alias("present"))
    absent = groups.join(present, ["lang", "source"], "left").select(
        "lang", "source", F.col("p_absent").alias("p"), "p_absent", (F.col("n_terms") - F.coalesce("present", F.lit(0))).alias("terms")
    )
    other = groups.select("lang", F.col("source").alias("item"), F.col("p_absent").alias("q_absent"))
    p, p0, q0 = F.col("p"), F.col("p_absent"), F.col("q_absent")
    apart = counted.unionByName(absent).join(other, "lang").where("source <> item").select(
        "lang", "source", "item",
        (F.col("terms") * distance(p, q0)).alias("here"),
        (F.col("terms") * (distance(q0, p) - distance(q0, p0))).alias("there"),
    )
    # A source's own terms count in its row, and once more in the row of the other one.
    sides = apart.groupBy("lang", "source", "item").agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
    values = sides.select("lang", F.inline(F.array(
        F.struct("source", "item", F.col("here").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("there").alias("value")),
    ))).unionByName(shared_term_corrections(known))
    return values.groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value"))


def compare_sources(docs: DataFrame, min_docs: int = 3, top: int = 200, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How far each (lang, source) group of ``docs`` lies from the other sources, and the terms that set it apart.

    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows with part ``pair`` have every other source
    of the language and the summed distance of their term shares. Part ``term`` has the ``top`` terms that are more
    frequent in the group than in its language. A language keeps the terms of at least ``min_docs`` documents.

    Null text, lang and source count as empty. Groups without terms are compared as well, and a language
    that keeps no term has distances of 0. Repeated rows count each time, other columns are not read, and an
    empty table gives no rows. Ties go by the item's bytes.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    shards = SHARDS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    terms = saved(merge_runs(index_blocks(rows, shards, block_bytes), min_docs), "term-frequencies")
    langs = terms.where("first").groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "n_terms", "lang_total"])
    groups = saved(groups.withColumn("p_absent", share(F.lit(0), F.col("total"), F.col("n_terms"))), "source-totals")
    known = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "p_absent",
        share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        share(F.col("n_lang"), F.col("lang_total"), F.col("n_terms")).alias("q"),
    )
    telling = known.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value")
    )
    pairs = pair_distances(known, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda table: table.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(telling).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources of every landed document compared, language by language."""
    return compare_sources(landed(spark, data_dir, "documents"))
