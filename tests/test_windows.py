"""Count, sliding and session windows, and pair means, on hand-made rows."""

from tidepool.operators.chunks import complete_groups, pair_means
from tidepool.operators.sequence import ordered_scan
from tidepool.operators.windows import count_window, sessions, sliding


def _keyed(spark, values):
    return spark.createDataFrame([(i, 1, v) for i, v in enumerate(values)], "seq long, key long, value long")


def test_count_window_size_three(spark):
    out = count_window(_keyed(spark, [3, 5, 7, 4, 2]), ["key"], ["seq"], "value", 3)
    assert [r["values"] for r in out.orderBy("seq").collect()] == [[3], [3, 5], [3, 5, 7], [5, 7, 4], [7, 4, 2]]


def test_count_window_keeps_null_values(spark):
    df = spark.createDataFrame([(0, 1, "a"), (1, 1, None), (2, 1, "c"), (3, 2, None)], "seq long, key long, value string")
    out = {r.seq: (r.n, r["values"]) for r in count_window(df, ["key"], ["seq"], "value", 3).collect()}
    assert out == {0: (1, ["a"]), 1: (2, ["a", None]), 2: (3, ["a", None, "c"]), 3: (1, [None])}


def test_running_sum(spark):
    out = ordered_scan(_keyed(spark, [3, 5, 7, 4, 2]), ["key"], ["seq"], running={"t": ("sum", "value")})
    assert [r.t for r in out.orderBy("seq").collect()] == [3, 8, 15, 19, 21]


def test_pair_means_truncate_toward_zero(spark):
    out = pair_means(_keyed(spark, [3, 5, 7, 4, 2]), ["key"], ["seq"], "value")
    assert [(r.chunk_no, r.average) for r in out.orderBy("seq").collect()] == [(0, 4), (1, 5)]
    neg = pair_means(_keyed(spark, [-3, -4, 9223372036854775807, 9223372036854775807]), ["key"], ["seq"], "value")
    assert [r.average for r in neg.orderBy("seq").collect()] == [-3, 9223372036854775807]


def test_complete_groups_hold_back_partial(spark):
    out = complete_groups(_keyed(spark, [3, 5, 7, 4, 2]), ["key"], ["seq"], 2)
    assert [(r.seq, r.group_no) for r in out.orderBy("seq").collect()] == [(0, 0), (1, 0), (2, 1), (3, 1)]


def test_sliding_windows(spark):
    df = spark.createDataFrame([(1, 10000, "x", 0), (1, 11000, "y", 1)], "k long, ts long, a string, seq long")
    out = {r.window_start_ms: r["values"] for r in sliding(df, ["k"], "ts", 5000, 2000, "a", ["seq"]).collect()}
    assert out == {6000: ["x"], 8000: ["x", "y"], 10000: ["x", "y"]}


def test_sessions_merge_at_exact_gap(spark):
    df = spark.createDataFrame([(1, 0, 0), (1, 10000, 1), (1, 20001, 2)], "k long, ts long, seq long")
    out = sorted((r.session_start_ms, r.session_end_ms, r.n) for r in sessions(df, ["k"], ["ts", "seq"], "ts", 10000).collect())
    assert out == [(0, 20000, 2), (20001, 30001, 1)]
