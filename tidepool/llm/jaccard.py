"""Documents that share most of their word n-grams.

The overlap of two documents is an entry of the product of the document by n-gram incidence
matrix with its transpose. Most entries are zero or too small to matter, so only some are
computed: documents whose sizes and rarest n-grams allow a similarity of ``similarity`` or more
are paired, and the product of those rows is accumulated block by block.

Groups of similar documents are found through the member that shares most with the others, so
that thousands of copies are not paired with each other. What it leaves apart is compared with
a few more members of each group. Pairs that could still join two groups are then compared one
by one; no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.llm.arrays import Hashes, chunks, mixed, word_arrays
from tidepool.llm.components import connected_components
from tidepool.llm.tables import landed, saved, sized

N_WORDS = 5
SIMILARITY_PERCENT = 75
#: Frequent n-grams that are known by name, at most. Any number gives the same links; more leave fewer pairs to compare.
MAX_FREQUENT = 500_000
#: An n-gram in this many documents of one batch counts as frequent.
FREQUENT_IN_BATCH = 4
#: Documents with one n-gram in common that all others with it are compared with, before the remaining pairs are.
N_CENTRES = 16
#: Ids with at most one number each that are broadcast; more of them are joined by a shuffle.
MAX_BROADCAST_IDS = 2_000_000
#: Sizes of sets are looked up in bands, so many for each factor of e.
BANDS = 32
#: Similar documents have several of their rarest n-grams in common, one more for each so many that they must share in all.
#: Fewer make chance matches rarer, for more rows to group.
SHARED_PER_RARE = 20
#: Length of the bitmap by which most pairs are told apart; a multiple of 64.
BITS = 2048


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the distinct lower-cased n-grams of each text, in order.

    A text with fewer words has one n-gram, all of its words.
    """
    _, _, words, first = word_arrays(data, offsets, lower=True)
    hashes, sizes = Hashes(words), np.diff(first)
    n_grams = np.where(sizes >= n_words, sizes - n_words + 1, np.minimum(sizes, 1))
    text = np.repeat(np.arange(len(sizes)), n_grams)
    start = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(n_grams) - n_grams, n_grams)
    found = hashes.of(start, np.minimum(start + n_words, first[text + 1]))
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.concatenate(([True], (text[1:] != text[:-1]) | (found[1:] != found[:-1])))[: len(text)]
    return text[new], found[new]


def set_sizes(texts: DataFrame, n_words: int) -> DataFrame:
    """doc_id, number of n-grams, and two sums over them that name the set.

    ``frequent`` has, in one row of each batch, the n-grams that are frequent in the batch, with counts.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, sums, every = np.zeros(len(batch), np.int64), np.zeros((2, len(batch)), np.uint64), [np.zeros(0, np.uint64)]
            for a, b, data, offsets in chunks(batch["text"]):
                text, grams = shingle_sets(data, offsets, n_words)
                size[a:b] = np.bincount(text, minlength=b - a)
                np.add.at(sums[0], text + a, grams)
                np.add.at(sums[1], text + a, mixed(grams))
                every.append(grams)
            found, n = np.unique(np.concatenate(every), return_counts=True)
            found, n = found[n >= FREQUENT_IN_BATCH], n[n >= FREQUENT_IN_BATCH]
            counted = pa.StructArray.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])
            ends = np.full(len(batch) + 1, len(found), np.int32)
            ends[0] = 0
            columns = [batch["doc_id"], *map(pa.array, (size, *sums.view(np.int64))), pa.ListArray.from_arrays(pa.array(ends), counted)]
            yield pa.record_batch(columns, ["doc_id", "n", "sum1", "sum2", "frequent"])

    return texts.mapInArrow(measure, "doc_id long, n long, sum1 long, sum2 long, frequent array<struct<gram:long,n:long>>")


def frequent_shingles(sets: DataFrame, limit: int = MAX_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams among those that are frequent in some batch, at most ``limit``, and the rank of each; the rarest has 1."""
    counted = sets.select(F.inline("frequent")).groupBy("gram").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "gram").limit(limit).select("gram").toPandas()
    grams = top["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], (len(grams) - order).astype(np.int32)


def ranks(grams: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The rank of each n-gram among the frequent ones; 0 for all others."""
    known, rank = frequent
    if not len(known):
        return np.zeros(len(grams), np.int32)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.where(known[at] == grams, rank[at], 0)


def rare_in_common(n: Column, percent: int) -> Column:
    """How many of the ``rarest_shingles`` two similar texts have in common at least, if neither has fewer than ``n`` n-grams."""
    return F.floor(n * percent / (100 * SHARED_PER_RARE)) + 1


def rarest_shingles(texts: DataFrame, frequent: tuple[np.ndarray, np.ndarray], n_words: int, percent: int) -> DataFrame:
    """The rarest n-grams of each text, so many that a similar one has ``rare_in_common`` of them.

    One row for each: ``gram``, ``doc_id``, ``text`` (a name of the set if the id has ``several``, else 0), its size ``n``,
    and how many of its n-grams are ``left``, that is, come after this one from the rarest to the most frequent.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in chunks(batch["text"]):
                text, grams = shingle_sets(data, offsets, n_words)
                order = np.lexsort((grams, ranks(grams, frequent), text))
                text, grams = text[order], grams[order]
                size = np.bincount(text, minlength=b - a)
                nth = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                rare = nth <= (size - -(-percent * size // 100) + percent * size // (100 * SHARED_PER_RARE))[text]
                names = np.zeros(b - a, np.uint64)
                np.add.at(names, text, grams)
                names[~batch["several"].slice(a, b - a).to_numpy(zero_copy_only=False)] = 0
                names, text, left = (names >> np.uint64(32)).astype(np.uint32).view(np.int32), text[rare], (size[text] - nth - 1)[rare]
                ids = batch["doc_id"].slice(a, b - a).take(pa.array(text))
                columns = [grams[rare].view(np.int64), ids, names[text], size[text].astype(np.int32), left.astype(np.int32)]
                yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["gram", "doc_id", "text", "n", "left"])

    return texts.mapInArrow(pick, "gram long, doc_id long, text int, n int, left int")


def bitmaps(texts: DataFrame, n_words: int) -> DataFrame:
    """(doc_id, n, bits): the set of each text as a row of ``BITS`` bits, each standing for many n-grams."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in chunks(batch["text"]):
                text, grams = shingle_sets(data, offsets, n_words)
                bits = np.zeros((b - a, BITS), bool)
                bits[text, (grams % np.uint64(BITS)).astype(np.int64)] = True
                rows = pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())
                n = pa.array(np.bincount(text, minlength=b - a))
                yield pa.record_batch([batch["doc_id"].slice(a, b - a), n, rows], ["doc_id", "n", "bits"])

    return texts.mapInArrow(mark, "doc_id long, n long, bits binary")


def promising(pairs: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """The pairs whose bitmaps allow the similarity: a bit that only one set has proves an n-gram that the other lacks."""
    side = lambda name: bits.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))
    rows = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint64).reshape(-1, BITS // 64) for c in ("bits_a", "bits_b"))
            n_x, n_y = batch["n_a"].to_numpy(), batch["n_b"].to_numpy()
            alone = lambda own, other: np.bitwise_count(own & ~other).sum(axis=1, dtype=np.int64)
            both = np.minimum(n_x - alone(x, y), n_y - alone(y, x))
            kept = pa.array(both * 100 >= (n_x + n_y - both) * percent)
            yield pa.record_batch([batch["a"].filter(kept), batch["b"].filter(kept)], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long").distinct()


def overlaps(pairs: DataFrame, texts: DataFrame, n_words: int) -> DataFrame:
    """(a, b, ``n_both``, ``n_either``) for each pair: the chosen entries of the incidence product, in blocks of rows."""
    # Few texts are in a pair; the others need not be shuffled.
    ends = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-ids")
    texts = texts.join(sized(ends, MAX_BROADCAST_IDS), "doc_id", "left_semi")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    rows = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                block = batch.slice(start, 256)
                both = pa.concat_arrays([block["text_a"], block["text_b"]])
                entries = [(t + a, g) for a, _, data, offsets in chunks(both) for t, g in [shingle_sets(data, offsets, n_words)]]
                pair, gram = (np.concatenate(c) for c in zip(*entries))
                pair %= len(block)  # the two documents of a pair share a row
                order = np.lexsort((gram, pair))
                pair, gram = pair[order], gram[order]
                shared = pair[1:][(pair[1:] == pair[:-1]) & (gram[1:] == gram[:-1])]
                n_both = np.bincount(shared, minlength=len(block))
                n_either = np.bincount(pair, minlength=len(block)) - n_both
                yield pa.record_batch([block["a"], block["b"], pa.array(n_both), pa.array(n_either)], ["a", "b", "n_both", "n_either"])

    return rows.mapInArrow(multiply, "a long, b long, n_both long, n_either long")


def size_range(n: Column, left: Column, so_far: Column | int, percent: int) -> tuple[Column, Column]:
    """The sizes of sets that a set of ``n`` can be similar to, if ``so_far`` n-grams are in common and ``left`` more come after them."""
    return n * percent / 100, (left + so_far) * (100 + percent) / percent - n


def similar_groups(docs: DataFrame, n_words: int = N_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked when their sets of n-grams have at least ``percent`` percent of their
    union in common. ``component_id`` is the smallest id that links lead to, the own one included.
    Null and empty texts have no n-grams and no links. Repeated rows are copies and linked. Rows
    without an id have no links and a null component. Rows that share an id but not the text
    link their groups. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = saved(set_sizes(texts, n_words), "set-sizes")
    named = sets.where("n > 0 and doc_id is not null")
    # Documents with the same set are one row of the matrix, named by the smallest id.
    classes = saved(named.groupBy("n", "sum1", "sum2").agg(F.min("doc_id").alias("first")), "set-classes")
    first = named.join(classes, ["n", "sum1", "sum2"]).groupBy("doc_id").agg(
        F.min("first").alias("first"), F.max(F.expr("doc_id = first")).alias("is_first"), F.expr("min(sum1) <> max(sum1)").alias("several")
    )
    first = saved(first, "first-copies")
    texts = texts.where("doc_id is not null")
    # Only the few ids that are copies or have several texts are looked up, so that the texts stay in place.
    special = sized(first.where("several or not is_first").select("doc_id", "is_first", "several"), MAX_BROADCAST_IDS)
    firsts = texts.join(special, "doc_id", "left").where(F.coalesce("is_first", F.lit(True)))
    firsts = firsts.select("doc_id", "text", F.coalesce("several", F.lit(False)).alias("several"))
    rare = rarest_shingles(firsts, frequent_shingles(sets), n_words, percent)
    by_gram = Window.partitionBy("gram")
    by_size = by_gram.orderBy("n")
    shared = rare.select(
        "*", F.min("doc_id").over(by_gram).alias("low"), F.max("doc_id").over(by_gram).alias("high"), F.count("*").over(by_gram).alias("n_docs"),
        F.min("n").over(by_gram).alias("least"), F.lag("n").over(by_size).alias("smaller"), F.lead("n").over(by_size).alias("larger"),
    )
    # Many texts share an n-gram only with texts that are too long or too short for a link; those rows are left out.
    fewest, most = size_range(F.col("n"), F.col("left"), rare_in_common(F.col("n"), percent), percent)
    partner = ((F.col("smaller") >= fewest) & (F.col("least") <= most)) | (F.col("larger") <= most)
    shared = shared.where((F.col("low") < F.col("high")) & partner).groupBy("gram", "doc_id", "text", "n", "left").agg(F.max("n_docs").alias("n_docs"))
    shared = saved(shared, "shared-shingles")
    # In a large collection most texts share some rare n-gram by chance, but too few of them for a link.
    degree = shared.groupBy("doc_id").agg(F.sum("n_docs").alias("degree"), F.count("*").alias("n_rare"), F.min("n").alias("n"))
    enough = F.col("n_rare") >= rare_in_common(F.col("n") * percent / 100, percent)
    degree = sized(saved(degree.where(enough).select("doc_id", "degree"), "compared-ids"), MAX_BROADCAST_IDS)
    shared = saved(shared.join(degree, "doc_id"), "likely-shingles")
    compared = saved(texts.join(degree.select("doc_id"), "doc_id").dropDuplicates(["doc_id", "text"]), "compared-texts")

    bits = saved(bitmaps(compared, n_words), "bitmaps")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = saved(promising(pairs, bits, percent), "promising-pairs")
        return overlaps(pairs, compared, n_words).where(F.col("n_both") * 100 >= F.col("n_either") * percent).select("a", "b")

    # Up to their first n-grams in common two documents share nothing else; what is left must suffice for a link.
    left = F.expr("least(x.left, y.left)")
    near = (left + rare_in_common(F.expr("least(x.n, y.n)"), percent)) * (100 + percent) >= F.expr("x.n + y.n") * percent

    def possible(rows: DataFrame) -> DataFrame:
        """Pairs (x, y), one row for each rare n-gram in common that is ``near``, that can still reach the similarity."""
        counted = rows.groupBy(
            F.expr("least(x.doc_id, y.doc_id)").alias("a"), F.expr("greatest(x.doc_id, y.doc_id)").alias("b"),
            F.col("x.text").alias("text_x"), F.col("y.text").alias("text_y"), F.expr("x.n + y.n").alias("n_sum"),
        ).agg((F.count("*") + F.min(left)).alias("most"))  # those in common so far, and all that are left after the last one
        return counted.where(F.col("most") * (100 + percent) >= F.col("n_sum") * percent).select("a", "b").distinct()

    # First each document with the best connected one that shares an n-gram. Among equals it is the one with most n-grams left:
    # the text that others were copied from has none of its own, and is like more of them than any copy is.
    member = F.struct("doc_id", "text", "n", "left")
    hubs = shared.groupBy("gram").agg(F.max_by(member, F.struct("degree", "left", "doc_id")).alias("x"))
    stars = shared.select("gram", member.alias("y")).join(hubs, "gram").where(near & F.expr("x.doc_id <> y.doc_id"))
    stars = saved(possible(stars), "star-pairs")
    links = saved(linked(stars), "star-links")
    groups = connected_components(links)

    def between(groups: DataFrame, rows: DataFrame) -> DataFrame:
        """(gram, x) for the n-grams of ``rows`` whose documents lie in several groups; x is a document with its group."""
        placed = rows.join(sized(groups, MAX_BROADCAST_IDS), F.col("doc_id") == F.col("id"), "left").select(
            "gram", F.struct("doc_id", "text", "n", "left", F.coalesce("component", "doc_id").alias("component")).alias("x")
        )
        several = placed.groupBy("gram").agg(F.min("x.component").alias("low"), F.max("x.component").alias("high")).where("low < high")
        return saved(placed.join(several.select("gram"), "gram"), "shingles-between-groups")

    apart = F.expr("x.component <> y.component")

    # Near copies that differ from the best connected one are often linked to others: a few are tried for all.
    placed = between(groups, shared)
    nth = F.row_number().over(by_gram.orderBy(F.xxhash64("x.doc_id"), "x.doc_id"))
    centres = placed.withColumn("nth", nth).where(F.col("nth") <= N_CENTRES).select("gram", F.col("x").alias("y"))
    tried = saved(possible(placed.join(centres, "gram").where(near & apart)).join(stars, ["a", "b"], "left_anti"), "centre-pairs")
    links = saved(links.union(linked(tried)), "centre-links")
    groups = connected_components(links)

    # Then the pairs that share an n-gram but still lie in different groups. Only documents outside an n-gram's largest
    # group look for others, and only among sizes that allow a link, so neither a large group nor a common passage is
    # paired with itself. The first n-gram in common is enough to find a pair, and there all that are left must suffice:
    # a text that is a little too different from a large group has its own n-grams first, and then too few are left.
    placed = between(groups, placed.select("gram", "x.doc_id", "x.text", "x.n", "x.left"))
    counted = placed.groupBy("gram", "x.component").agg(F.count("*").alias("n"))
    largest = counted.groupBy("gram").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n_docs"))
    placed = placed.join(largest, "gram")
    # The few documents of most n-grams are all in one band, since a row for each band would be more than their pairs.
    band = lambda size: F.when(F.col("n_docs") > BANDS, F.floor(F.log(size) * BANDS).cast("int")).otherwise(0)
    fewest, most = size_range(F.col("x.n"), F.col("x.left"), 1, percent)
    looking = placed.where((F.col("x.component") != F.col("largest")) & (fewest <= most))
    looking = looking.select("gram", "x", F.explode(F.sequence(band(fewest), band(most))).alias("band"))
    found = placed.select("gram", F.col("x").alias("y"), band(F.col("x.n")).alias("band"), (F.col("x.component") == F.col("largest")).alias("in_largest"))
    enough_left = (left + 1) * (100 + percent) >= F.expr("x.n + y.n") * percent
    rest = possible(looking.join(found, ["gram", "band"]).where(enough_left & apart & (F.col("in_largest") | F.expr("x.doc_id < y.doc_id"))))
    rest = saved(rest.join(stars.union(tried), ["a", "b"], "left_anti"), "pairs-between-groups")
    more = saved(linked(rest), "links-between-groups")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    component = first.join(groups, F.col("first") == F.col("id"), "left").select("doc_id", F.coalesce("component", "first").alias("component"))
    return sets.join(component, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each landed document belongs to."""
    return similar_groups(landed(spark, data_dir, "documents"))
