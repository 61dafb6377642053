"""Removing byte strings that occur more than once, by deep-shallow suffix sorting.

Suffixes are sorted to a shallow depth by a multikey sort, eight bytes at a time. Those that
still agree have long common prefixes; comparing them byte by byte would be slow, so blind
tries order them: a search looks only at the bytes where known suffixes branch, and one
comparison at its end tells how far the new suffix agrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.arrays import BYTE_SYMBOLS, Hashes
from tidepool.llm.repeats import byte_hashes, covered, settled_and_open, window_runs, with_runs
from tidepool.llm.tables import landed, saved, sized

LENGTH = 200
#: Bytes of the short piece by which equal strings find each other.
GRAM = 100
#: Depth in bytes of the multikey sort.
SHALLOW = 24
#: Stretches of text that one task sorts together, on average.
STRETCHES_PER_TASK = 5_000
#: Stretches with one short piece in common that are sorted together, at most; those of a more common piece are told
#: apart by what surrounds it, in slices of so many places of the piece.
MAX_TOGETHER, PLACES = 500, 20


def agreeing(data: np.ndarray, starts: np.ndarray, depth: int = SHALLOW) -> np.ndarray:
    """Group numbers of the suffixes at ``starts`` after a multikey sort to ``depth``; -1: alone."""
    group, open_ = np.zeros(len(starts), np.int64), np.arange(len(starts))
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    for at in range(0, depth, 8):
        keys = np.ascontiguousarray(eight[starts[open_] + at]).view(">u8").ravel()
        order = np.lexsort((keys, group[open_]))
        keys, own = keys[order], group[open_][order]
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (own[1:] != own[:-1])))
        number = np.cumsum(new) - 1
        alone = np.bincount(number)[number] == 1
        group[open_[order]] = np.where(alone, -1, number)
        open_ = open_[order][~alone]
        if not len(open_):
            break
    return group


class BlindTrie:
    """Orders strings of one length; equal strings share a leaf."""

    def __init__(self) -> None:
        self.root = None  # a leaf [string, members], or a branch (depth, {byte: child})

    def add(self, string: bytes, member: int) -> None:
        if self.root is None:
            self.root = [string, [member]]
            return
        node, path = self.root, []
        while type(node) is tuple:  # look at branching bytes only
            path.append(node)
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        other = node[0]
        if other == string:
            node[1].append(member)
            return
        differ = int.from_bytes(other) ^ int.from_bytes(string)
        depth = len(string) - (differ.bit_length() + 7) // 8
        leaf, above = [string, [member]], None
        for branch in path:
            if branch[0] >= depth:
                break
            above = branch
        below = self.root if above is None else above[1].get(string[above[0]])
        if type(below) is tuple and below[0] == depth:
            below[1][string[depth]] = leaf
            return
        branch = (depth, {other[depth]: below, string[depth]: leaf})
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch

    def leaves(self) -> Iterator[tuple[bytes, list[int]]]:
        """(string, members) in order."""
        stack = [self.root] if self.root is not None else []
        while stack:
            node = stack.pop()
            if type(node) is tuple:
                stack += [child for _, child in sorted(node[1].items(), reverse=True)]
            else:
                yield node[0], node[1]


def repeated_suffixes(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes agree with another one in their first ``length`` bytes."""
    repeated = np.zeros(len(starts), bool)
    if not len(starts):
        return repeated
    group = agreeing(np.frombuffer(data, np.uint8), starts, min(SHALLOW, length // 8 * 8))
    order = np.argsort(group, kind="stable")
    order = order[np.searchsorted(group[order], 0) :]
    borders = np.flatnonzero(np.diff(group[order])) + 1
    for members in np.split(order, borders) if len(order) else ():
        trie = BlindTrie()
        for member, start in zip(members.tolist(), starts[members].tolist()):
            trie.add(data[start : start + length], member)
        for _, same in trie.leaves():
            if len(same) > 1:
                repeated[same] = True
    return repeated


def by_surroundings(text: bytes, run: dict, length: int, gram: int, places: int = PLACES) -> Iterator[tuple[int, int, int]]:
    """(first string, number of strings, key) of slices of a run; equal strings have equal keys.

    Equal strings have the run's short piece at the same place. Those with the piece within ``places`` neighbouring places
    share all but ``places - 1`` of their bytes, and the key is a hash of these. So a common line that is shorter
    than that does not bring strings of different texts together.
    """
    first, last = run["first"], run["first"] + run["size"] - 1
    hashes = Hashes(BYTE_SYMBOLS[np.frombuffer(text[first : last + length], np.uint8)])
    piece = first + int(np.argmax(hashes.each(gram).view(np.int64) == run["anchor"]))
    for place in range(0, length - gram + 1, places):
        a, b = max(first, piece - place - places + 1), min(last, piece - place)
        if a <= b:
            common = text[piece - place : piece - place + length - places + 1]
            yield a, b - a + 1, int.from_bytes(hashlib.blake2b(common, digest_size=7).digest())


def repeated_strings(texts: DataFrame, opened: DataFrame, length: int, gram: int, max_together: int) -> DataFrame:
    """Runs (doc_id, first, size) of strings in open runs that occur at least twice among them."""
    n_tasks = max(1, opened.count() // STRETCHES_PER_TASK)
    # At most one for every ``max_together`` open runs.
    common = saved(opened.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > max_together).select("anchor"), "common-pieces")
    opened = opened.join(sized(common.withColumn("common", F.lit(True)), 500_000), "anchor", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["runs"].is_valid())
            rows = [
                (i, first, key, text[first : first + size - 1 + length])
                for i, text, own in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["runs"].to_pylist())
                for r in own
                for first, size, key in (
                    by_surroundings(text, r, length, gram) if r["common"] else [(r["first"], r["size"], r["anchor"])]
                )
            ]
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "first", "anchor", "stretch"])

    def sort(table: pa.Table) -> pa.Table:
        stretches, ids = table["stretch"].to_pylist(), table["doc_id"].to_numpy()
        firsts, sizes = table["first"].to_numpy(), np.array([len(s) - length + 1 for s in stretches])
        offsets = np.cumsum([0, *map(len, stretches)])[:-1]
        nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = np.flatnonzero(repeated_suffixes(b"".join(stretches), np.repeat(offsets, sizes) + nth, length))
        own, at = np.repeat(np.arange(len(sizes)), sizes)[found], nth[found]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(own) != 0) | (np.diff(at) != 1)))) if len(found) else found
        size = np.diff(np.append(new, len(found)))
        columns = [ids[own[new]], (firsts[own[new]] + at[new]).astype(np.int32), size.astype(np.int32)]
        return pa.table(dict(zip(("doc_id", "first", "size"), columns)))

    stretches = with_runs(texts, opened).mapInArrow(cut, "doc_id long, first int, anchor long, stretch binary")
    by_anchor = stretches.groupBy(F.pmod("anchor", F.lit(n_tasks)).alias("part"))
    return by_anchor.applyInArrow(sort, "doc_id long, first int, size int")


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, max_together: int = MAX_TOGETHER) -> DataFrame:
    """Each row of ``docs`` without the bytes in a string of ``length`` bytes that also starts elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches), ``kept_sha256``
    and ``kept``, the remaining bytes. All occurrences go, the first too, within one document as
    well as across; strings are judged on the input and never cross documents. Null and empty
    texts have no bytes. Rows without an id are kept whole and repeat nothing. A row that occurs
    twice repeats itself. Rows that share an id should be copies: each loses what any of them
    repeats. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = saved(window_runs(texts, byte_hashes, length, gram), "byte-runs")
    settled, opened = settled_and_open(runs)
    removed = settled.select("doc_id", "first", "size").unionByName(repeated_strings(texts, opened, length, gram, max_together))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["runs"].to_pylist()):
                data = np.frombuffer(text or b"", np.uint8)
                gone = covered(own, length, len(data))
                kept = data[~gone].tobytes()
                n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return with_runs(texts, removed).mapInArrow(keep, schema)


def document_unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed document keeps when repeated byte strings are removed."""
    return remove_repeated_strings(landed(spark, data_dir, "documents")).drop("kept")
