"""Quality rules: plain limits, then boosted trees over statistics of each document.

Trees are fitted on a bounded sample of labelled documents and flattened into numpy
arrays of nodes, so one vectorised walk scores a whole batch. Chosen features are
monotone: more symbols or repetition never raises a document's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import landed

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "mean_word", "symbols", "dup_lines", "repeats", "capitals", "marks", "short_words", "different")
#: -1: a higher value may only lower the score.
MONOTONE = (0, 0, -1, -1, -1, -1, -1, 0, 0)
#: Labelled documents that the trees are fitted on, at most.
MAX_LABELLED = 20_000


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, upto = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def repeated_lines(data: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in data.split(b"\n") if x.split(None, 1)]
    return len(lines) - len(set(lines))


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts that the limits use and the features that the trees use."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, n_chars = len(words), len(text or "")
    chars = n_chars - (len(data) - len(data.translate(None, b" \t\n\r\x0b\x0c")))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    dup_lines, repeats = repeated_lines(data), repeated_words(words)
    per_char, per_word = max(chars, 1), max(n, 1)
    features = [
        float(np.log1p(n)),
        chars / per_word,
        symbols / per_char,
        dup_lines / (data.count(b"\n") + 1),
        repeats / per_word,
        (len(data) - len(data.translate(None, CAPITALS))) / per_char,
        data.count(b"!") / per_char,
        sum(len(w) < 4 for w in words) / per_word,
        len(set(words)) / per_word,
    ]
    return [n, chars, symbols, dup_lines, repeats], features


@dataclass(frozen=True)
class Trees:
    """Complete binary trees in flat arrays: node i has children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); the right child takes larger values
    value: np.ndarray  # (trees, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of good quality for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total


def _best_split(bins, grad, hess, rows, low, high, monotone, n_bins):
    """(gain, feature, bin, value left, value right) of the best allowed split of ``rows``."""
    weight = lambda g, h: np.clip(-g / (h + 1.0), low, high)  # the leaf value within its bounds
    score = lambda g, h, v: -(g * v + 0.5 * (h + 1.0) * v * v)
    g_all, h_all = grad[rows].sum(), hess[rows].sum()
    best = (1e-6, -1, 0, 0.0, 0.0)
    for f in range(bins.shape[1]):
        g = np.bincount(bins[rows, f], grad[rows], n_bins).cumsum()[:-1]
        h = np.bincount(bins[rows, f], hess[rows], n_bins).cumsum()[:-1]
        left, right = weight(g, h), weight(g_all - g, h_all - h)
        gain = score(g, h, left) + score(g_all - g, h_all - h, right) - score(g_all, h_all, weight(g_all, h_all))
        allowed = (h > 1.0) & (h_all - h > 1.0) & (monotone[f] * (right - left) >= 0)
        gain = np.where(allowed, gain, -np.inf)
        if gain.max(initial=-np.inf) > best[0]:
            i = int(gain.argmax())
            best = (float(gain[i]), f, i, float(left[i]), float(right[i]))
    return best


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotone: tuple[int, ...] = MONOTONE, n_trees: int = 40, depth: int = 3,
    rate: float = 0.3, n_bins: int = 64,
) -> Trees:
    """Boost ``n_trees`` complete trees on the logistic loss.

    A split on a monotone feature must order its two sides, and their subtrees stay on
    their side of the middle value, so the whole model is monotone in that feature.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, threshold = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
    value, total = np.zeros((n_trees, inner + 1)), np.full(len(y), base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - y, p * (1 - p)
        nodes = {0: (np.arange(len(y)), -4.0, 4.0, 0.0)}
        for node in range(inner):
            rows, low, high, own = nodes[node]
            _, f, cut, left, right = _best_split(bins, grad, hess, rows, low, high, monotone, n_bins)
            if f < 0 or cut >= len(edges[f]):  # everything goes left, with the node's own value
                nodes[2 * node + 1], nodes[2 * node + 2] = nodes[node], (rows[:0], low, high, own)
                continue
            feature[t, node], threshold[t, node] = f, edges[f][cut]
            to_right, middle = bins[rows, f] > cut, (left + right) / 2
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(monotone[f], ((low, high),) * 2)
            nodes[2 * node + 1] = (rows[~to_right], *bounds[0], left)
            nodes[2 * node + 2] = (rows[to_right], *bounds[1], right)
        for leaf in range(inner + 1):
            rows, _, _, own = nodes[inner + leaf]
            value[t, leaf] = rate * own
            total[rows] += rate * own
    return Trees(base, feature, threshold, value)


def labelled_features(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``limit`` labelled documents, picked by a hash of their id."""
    picked = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most ``limit`` short rows

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [statistics(t)[1] for t in batch["text"].to_pylist()]
            yield pa.record_batch([pa.array(features, pa.list_(pa.float64())), batch["label"].cast(pa.int32())], ["x", "y"])

    rows = texts.mapInArrow(measure, "x array<double>, y int").limit(2 * limit).toPandas()
    return np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES)), rows["y"].to_numpy(float)


def fit_quality(docs: DataFrame, labels: DataFrame) -> Trees | None:
    """Trees fitted on labelled documents; None when fewer than two classes are labelled."""
    x, y = labelled_features(docs, labels)
    return fit_trees(x, y) if len(set(y)) > 1 else None


def judge_quality(docs: DataFrame, model: Trees | None, threshold: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with its counts, score and verdict, its own columns first.

    ``base_failed``: under 50 words, or more than half of the words repeated. ``kept``: passes
    the limits and the trees give good quality a chance of at least ``threshold``; without a
    model the limits decide alone. Null and empty texts hold no words and are not kept.
    Repeated rows are judged alike. A column of the input that has the name of an added one
    is replaced.
    """
    names = [*COUNTS, "score", "base_failed", "kept"]
    own = docs.drop(*names)
    types = ["long"] * len(COUNTS) + ["double", "boolean", "boolean"]
    added = F.struct(*(F.lit(None).cast(t).alias(n) for n, t in zip(names, types)))
    schema = own.select("*", *(added[n].alias(n) for n in names)).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = [statistics(t) for t in batch["text"].to_pylist()]
            counts = np.array([m[0] for m in measured], np.int64).reshape(-1, len(COUNTS))
            features = np.array([m[1] for m in measured], float).reshape(-1, len(FEATURES))
            failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
            score = 1 / (1 + np.exp(-model.score(features))) if model else np.ones(len(counts))
            columns = [*counts.T, score, failed, ~failed & (score >= threshold)]
            yield pa.record_batch([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *names])

    return own.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every landed document."""
    docs = landed(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, landed(spark, data_dir, "labels"))
    return judge_quality(docs, model).drop("text")
