"""The audit of filters against a plain run of every order."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from tidepool.llm import filter_audit


def plain(docs, labels):
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, is_toxic in labels if is_toxic == 1 and i is not None}
    failed = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": copy,
        }
        failed.append((doc_id, source or "", {f for f, bad in fails.items() if bad}))
    rows, shapley = {}, Counter()
    for part in {p for _, p, _ in failed}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in failed if p == part]
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                fail = [f for _, p, f in failed if p == part and name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), len(fail) - len(gone), sum(f == {name} for f in fail),
                    sum(i in good for i in gone), sum(i in toxic for i in gone),
                )
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_equals_the_plain_version(spark):
    rng = random.Random(1)
    texts = [None, "", "  \n\x0b", "é" * 300]
    for _ in range(40):
        words = [f"{rng.choice(['w', 'W', 'ö', '#'] if rng.random() < 0.2 else ['w', 'ö'])}{rng.randrange(rng.choice([30, 400]))}" for _ in range(rng.choice([20, 199, 200, 260]))]
        texts.append(rng.choice([" ", "\t", "\xa0 "]).join(words))
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(160)]
    docs += docs[:3] + [(None, texts[5], "a"), (None, texts[5], "a"), (500, "x " * 30_000, "long")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 160, 2)] + [(None, 1, 1), (4, 1, 0), (999, 1, 1)]
    table = spark.createDataFrame([(*d, "x", 7) for d in docs], "doc_id long, text string, source string, part string, label int")
    found = filter_audit.audit_filters(table.repartition(4), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) == 600 * 4
    assert set(rows) == plain(docs, labels)


def test_bits_are_counted_as_one_by_one():
    rng = np.random.default_rng(0)
    for size in (0, 1, 2, 3, 4, 100, 12_345):
        words = rng.integers(0, 2**32, size, np.uint32)
        assert (filter_audit.bit_counts(words) == [(words >> np.uint32(i) & 1).sum() for i in range(32)]).all()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).collect() == []
