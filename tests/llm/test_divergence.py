"""The comparison of sources against a plain version that reads every term of every pair."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidepool.llm import divergence


def plain(rows, min_docs=3, top=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in docs.keys() | {g[0] for g in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // (total + len(kept)) for t in kept}

        q = share(whole)
        shares = {s: share(c) for s, c in groups.items()}
        apart = lambda a, b: (a - b) ** 2 // b
        for s, p in shares.items():
            pairs = [(sum(apart(p[t], other[t]) for t in kept), o) for o, other in shares.items() if o != s]
            terms = [(apart(p[t], q[t]), t) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda v: (-v[0], v[1].encode()))
                found |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(items[:limit], 1)}
    return found


def some_rows():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ab", "Über", "zz", "o", "日本") for b in "ABCdefgh"]
    say = lambda n: " ".join(rng.choice(words[: rng.randrange(5, 40)]) + rng.choice([" ", "-", "7", "\n"]) for _ in range(n))
    rows = [(i, say(rng.randrange(1, 200)), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "", None])) for i in range(150)]
    rows += [(200, None, "en", "silent"), (201, "", "en", "a"), (202, "12 34", "xx", "a"), (203, "once", "xx", "b"), (204, "ab" * 20_000, "en", "a")]
    return rows + rows[:5]


@pytest.mark.parametrize("block_bytes", [divergence.BLOCK_BYTES, 3_000])
def test_equals_the_plain_version(spark, block_bytes):
    rows = some_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, source string, n long, term string")
    found = divergence.compare_sources(docs.repartition(5), top=7, block_bytes=block_bytes).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain(rows, top=7)


def test_many_runs_are_merged_in_steps(spark):
    docs = spark.createDataFrame([(f"a b{'qrstuvw'[i % 7]} c", "en", "s") for i in range(60)], "text string, lang string, source string")
    runs = divergence.index_blocks(docs.repartition(6), 2, 300)
    terms = divergence.merge_runs(runs, 3, held_postings=4).collect()
    assert {r.term: r.n for r in terms} == {"a": 60, "c": 60} | {f"b{c}": len(range(i, 60, 7)) for i, c in enumerate("qrstuvw")}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.compare_sources(docs).collect() == []
