"""Patterns against brute-force matchers on generated events, with ties, exact
boundaries, null states and hot keys forced to split into blocks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.patterns import consecutive_pairs, followed_by, repeated_within_starts

KEYS = st.sampled_from([1, 2, 2, 2, 3])
STATES = st.sampled_from(["fail", "fail", "success", "FAIL", None, "create", "pay", "pay"])
events = st.lists(st.tuples(KEYS, STATES, st.integers(0, 30)), min_size=0, max_size=60)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, evs, scale):
    rows = [(k, s, t * scale, i) for i, (k, s, t) in enumerate(evs)]
    return rows, spark.createDataFrame(rows, "k long, state string, ts long, id long")


def _by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3])):
        out.setdefault(r[0], []).append(r)
    return out


@SETTINGS
@given(evs=events)
def test_consecutive_pairs_match_brute_force(spark, evs):
    spark.conf.set("tidepool.scan.blockRows", "4")
    try:
        rows, df = _frame(spark, evs, 1000)
        fail = F.col("state") == "fail"
        got = {(r.first_id, r.second_id) for r in consecutive_pairs(df, ["k"], ["ts", "id"], fail, fail, "ts", 5000, carry=["id"]).collect()}
    finally:
        spark.conf.unset("tidepool.scan.blockRows")
    want = set()
    for seq in _by_key(rows).values():
        for a, b in zip(seq, seq[1:]):
            if a[1] == "fail" and b[1] == "fail" and b[2] - a[2] < 5000:
                want.add((a[3], b[3]))
    assert got == want


@SETTINGS
@given(evs=events)
def test_followed_by_matches_brute_force(spark, evs):
    spark.conf.set("tidepool.scan.blockRows", "4")
    try:
        rows, df = _frame(spark, evs, 100_000)
        out = followed_by(df, ["k"], ["ts", "id"], F.col("state") == "create", F.col("state") == "pay", "ts", 600_000, ["id", "ts"])
        got = {(r.id, r.end_id, r.matched) for r in out.collect()}
    finally:
        spark.conf.unset("tidepool.scan.blockRows")
    want = set()
    for seq in _by_key(rows).values():
        for i, c in enumerate(seq):
            if c[1] != "create":
                continue
            nxt = next((p for p in seq[i + 1:] if p[1] == "pay"), None)
            want.add((c[3], nxt[3] if nxt else None, bool(nxt) and nxt[2] - c[2] < 600_000))
    assert got == want


@SETTINGS
@given(evs=events, need=st.integers(2, 4))
def test_repeated_within_matches_brute_force(spark, evs, need):
    spark.conf.set("tidepool.scan.blockRows", "4")
    try:
        rows, df = _frame(spark, evs, 10)
        qual = F.col("state").isin("pay", "fail")
        out = repeated_within_starts(df, ["k"], "ts", "id", qual, need, 100)
        got = {(r.start_id, r.qualifying_rows, r.matches) for r in out.collect()}
    finally:
        spark.conf.unset("tidepool.scan.blockRows")
    want = set()
    for seq in _by_key([r for r in rows if r[1] in ("pay", "fail")]).values():
        for i, s in enumerate(seq):
            c = sum(1 for r in seq[i:] if r[2] - s[2] < 100)
            if c >= need:
                want.add((s[3], c, c - need + 1))
    assert got == want


@SETTINGS
@given(evs=st.lists(st.tuples(KEYS, st.integers(0, 40)), min_size=0, max_size=60), gap=st.integers(1, 5))
def test_sessions_match_brute_force(spark, evs, gap):
    from tidepool.operators.windows import sessions

    spark.conf.set("tidepool.scan.blockRows", "3")
    try:
        rows = [(k, t, i) for i, (k, t) in enumerate(evs)]
        df = spark.createDataFrame(rows, "k long, ts long, id long")
        got = {(r.k, r.session_start_ms, r.session_end_ms, r.n) for r in sessions(df, ["k"], ["ts", "id"], "ts", gap).collect()}
    finally:
        spark.conf.unset("tidepool.scan.blockRows")
    want = set()
    by = {}
    for k, t, i in sorted(rows, key=lambda r: (r[1], r[2])):
        by.setdefault(k, []).append(t)
    for k, ts in by.items():
        start, prev, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - prev > gap:
                want.add((k, start, prev + gap, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.add((k, start, prev + gap, n))
    assert got == want
