"""Benchmark decontamination with spaced seeds.

A mask picks some of the words in a short window and ignores the rest, so a window still
hashes alike when an ignored word was replaced. Hashes of the benchmark are joined with
hashes of every position of every document. Each hit fixes how an item lies in a document;
the item's words are then compared in place, and also a few words further on or back, where an
inserted or missing word has moved them. A leak is confirmed by enough equal words of the whole
item, or by a long enough stretch of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.spans import bound
from tidepool.llm.tables import landed, saved, sized

#: The words that count, as starts of word pairs: 11011011 and 11110011 of eight words.
MASKS = ((0, 3, 6), (0, 2, 6))
#: Words that a mask spans.
SPAN = 8
#: Share of equal words, in the whole item or in a stretch of it, that makes a leak.
SIMILARITY = 0.75
#: Equal words that a stretch must have: the usual length of overlap that counts as contamination.
MIN_OVERLAP = 13
#: Words that may be inserted or missing between parts of an item.
MAX_SHIFT = 4
#: Benchmark seeds (about 20 bytes each) that are broadcast; more of them are joined by a shuffle.
MAX_BROADCAST_SEEDS = 2_000_000


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def seeds(text: Column, masks: Sequence[tuple[int, ...]] = MASKS) -> Column:
    """Hashes of all windows of a text: those of the first window under each mask, then the next window's."""
    pairs = lambda tokens: F.transform(tokens, lambda word, i: F.xxhash64(word, F.get(tokens, i + 1)))

    def masked(hashed: Column) -> Column:
        starts = F.slice(hashed, 1, F.greatest(F.size(hashed) - (SPAN - 1), F.lit(0)))
        seed = lambda mask, i: F.xxhash64(*(F.get(hashed, i + offset) for offset in mask))
        return F.flatten(F.transform(starts, lambda _, i: F.array(*(seed(mask, i) for mask in masks))))

    return bound(words(text), lambda tokens: bound(pairs(tokens), masked))


def seed_rows(texts: DataFrame, key: str, masks: Sequence[tuple[int, ...]]) -> DataFrame:
    """(key, ``at``, ``seed``) for every window and mask; ``at`` is the window's first word."""
    rows = texts.select(key, F.posexplode_outer(seeds(F.col("text"), masks)).alias("place", "seed"))
    return rows.select(key, F.floor(F.col("place") / len(masks)).cast("int").alias("at"), "seed")


def equal_words(tokens: Column, item: Column, first: Column) -> Column:
    """Places of the words of ``item`` that ``tokens`` has from ``first`` on.

    Words that moved by up to ``MAX_SHIFT`` count when three neighbours moved alike.
    """
    same = lambda i, shift: F.get(tokens, first + i + shift) == F.get(item, i)

    def moved(i: Column, shift: Column) -> Column:
        before = same(i - 1, shift) & (same(i - 2, shift) | same(i + 1, shift))
        return same(i, shift) & (before | (same(i + 1, shift) & same(i + 2, shift)))

    shifts = F.array(*(F.lit(shift) for shift in range(-MAX_SHIFT, MAX_SHIFT + 1) if shift))
    places = F.transform(item, lambda _, i: i)
    return F.filter(places, lambda i: same(i, F.lit(0)) | F.exists(shifts, lambda shift: moved(i, shift)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: Sequence[tuple[int, ...]] = MASKS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """One row for each document and benchmark item that it contains: ``doc_id``, ``item_id``,
    the position ``first_word`` and number ``n_words`` of the item's words, and ``n_equal`` found there.

    Items are found when one window of a mask matches and the document has at least ``similarity``
    of their words around it, or of a stretch with ``MIN_OVERLAP`` equal words. Items of under eight words cannot be told from ordinary phrases and match
    nothing; nor do null and empty texts. Repeated rows give one result. Rows without an id are
    searched like others and share the null id. Other columns are not read.
    """
    items = saved(benchmark.where("item_id is not null").select("item_id", "text"), "benchmark-items")
    item_seeds = saved(seed_rows(items, "item_id", masks).withColumnRenamed("at", "item_at").distinct(), "benchmark-seeds")
    hits = (
        seed_rows(docs, "doc_id", masks)
        .join(sized(item_seeds, MAX_BROADCAST_SEEDS), "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"))
        .distinct()
    )
    # Only documents with a hit are read again. A hit takes some 20 bytes, so many can be broadcast.
    hits = sized(saved(hits.withColumnRenamed("doc_id", "hit_id"), "benchmark-hits"), MAX_BROADCAST_SEEDS)
    placed = (
        docs.select("doc_id", "text")
        .join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")))
        .join(items.select("item_id", words(F.col("text")).alias("item_words")), "item_id")
    )

    def dense(equal: Column) -> Column:
        stretch = lambda place, i: F.get(equal, i + (MIN_OVERLAP - 1)) - place + 1
        return F.size(F.filter(equal, lambda place, i: stretch(place, i) * similarity <= MIN_OVERLAP)) > 0

    equal = bound(words(F.col("text")), lambda tokens: equal_words(tokens, F.col("item_words"), F.col("first_word")))
    counted = bound(equal, lambda places: F.struct(F.size(places).alias("n"), dense(places).alias("dense")))
    return (
        placed.select("doc_id", "item_id", "first_word", F.size("item_words").alias("n_words"), counted.alias("equal"))
        .where((F.col("equal.n") >= similarity * F.col("n_words")) | F.col("equal.dense"))
        .withColumn("n_equal", F.col("equal.n"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_equal", -F.col("first_word"), "n_words")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.n_words", "best.n_equal")
    )


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the landed documents."""
    return find_leaks(landed(spark, data_dir, "documents"), landed(spark, data_dir, "benchmark"))
