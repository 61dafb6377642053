"""Sequence patterns on small hand-made event lists, including exact boundaries."""

from pyspark.sql import functions as F

from tidepool.operators import patterns
from tidepool.operators.patterns import (
    consecutive_pairs,
    followed_by,
    repeated_within_matches,
    repeated_within_starts,
)

B = 1597905200000


def _logins(spark, rows):
    return spark.createDataFrame(rows, "id long, state string, ts long, log_id long")


def test_consecutive_fail_pairs(spark):
    rows = [
        (1, "fail", B + 34000, 1), (1, "success", B + 35000, 2),
        (2, "fail", B + 36000, 3), (2, "fail", B + 37000, 4), (2, "fail", B + 38000, 5),
        (3, "fail", B + 39000, 6), (3, "success", B + 40000, 7),
        # A success in between breaks the pair; 4999 ms matches, 5000 ms does not.
        (4, "fail", 0, 8), (4, "success", 1, 9), (4, "fail", 2, 10),
        (5, "fail", 0, 11), (5, "fail", 4999, 12), (5, "fail", 9999, 13),
        (6, None, 0, 14), (6, "fail", 1, 15), (6, "FAIL", 2, 16),
        (7, "fail", 5, 17), (7, "fail", 5, 18),
    ]
    fail = F.col("state") == "fail"
    out = consecutive_pairs(_logins(spark, rows), ["id"], ["ts", "log_id"], fail, fail, "ts", 5000)
    got = sorted((r.id, r.first_log_id, r.second_log_id) for r in out.collect())
    assert got == [(2, 3, 4), (2, 4, 5), (5, 11, 12), (7, 17, 18)]


def test_followed_by_pay_within(spark):
    rows = [
        (1, "create", B + 34000, 1), (1, "pay", B + 35000, 2),
        (2, "create", B + 36000, 3), (2, "pay", B + 37000, 4),
        (3, "create", B + 39000, 5),
        (4, "create", 0, 6), (4, "create", 10, 7), (4, "pay", 20, 8),
        (5, "create", 0, 9), (5, "pay", 10, 10), (5, "pay", 20, 11),
        (6, "create", 0, 12), (6, "pay", 600000, 13),
        (7, "create", 0, 14), (7, "pay", 599999, 15),
        (8, "pay", 0, 16), (8, "create", 0, 17),
        (9, "create", 0, 19), (9, "pay", 0, 18),
    ]
    df = spark.createDataFrame(rows, "order_id long, state string, ts long, log_id long")
    out = followed_by(df, ["order_id"], ["ts", "log_id"], F.col("state") == "create", F.col("state") == "pay",
                      "ts", 600000, ["log_id", "ts"])
    got = sorted((r.log_id, r.matched, r.end_log_id) for r in out.collect())
    assert got == [
        (1, True, 2), (3, True, 4), (5, False, None),
        (6, True, 8), (7, True, 8), (9, True, 10),
        (12, False, 13), (14, True, 15), (17, False, None), (19, False, None),
    ]


def _brute_runs(rows, n, within):
    by = {}
    for uid, money, ts, lid in rows:
        if money is not None and money == money and money > 0:
            by.setdefault(uid, []).append((ts, lid))
    starts, matches = {}, set()
    for uid, evs in by.items():
        evs.sort()
        for i, (ts, lid) in enumerate(evs):
            run = [e for e in evs[i:] if e[0] - ts < within]
            if len(run) >= n:
                starts[lid] = (len(run), len(run) - n + 1)
                for k in range(n, len(run) + 1):
                    matches.add((lid, run[k - 1][1], k))
    return starts, matches


def test_repeated_within(spark):
    rows = [("100XX", 0.0, B + 34000 + i * 1000, i) for i in range(1)]
    rows += [("100XX", 100.0 * i, B + 34000 + i * 1000, i) for i in range(1, 6)]
    rows += [("101XX", 0.0, B + 40000, 10), ("101XX", 100.0, B + 41000, 11)]
    # Six and seven qualifying rows in a day, ties, NaN, nulls and a refund.
    rows += [("six", 1.0, 1000 * i, 20 + i) for i in range(6)]
    rows += [("seven", 1.0, 0, 40 + i) for i in range(7)]
    rows += [("edge", 1.0, t, 60 + i) for i, t in enumerate([0, 1, 2, 3, 86_400_000, 86_399_999])]
    rows += [("odd", v, i, 80 + i) for i, v in enumerate([1.0, float("nan"), None, -1.0, 2.0, 3.0, 4.0, 5.0])]
    df = spark.createDataFrame(rows, "uid string, money double, ts long, log_id long")
    pos = (F.col("money") > 0) & ~F.isnan("money")
    starts = repeated_within_starts(df, ["uid"], "ts", "log_id", pos, 5, 86_400_000)
    got = {r.start_log_id: (r.qualifying_rows, r.matches) for r in starts.collect()}
    exp_starts, exp_matches = _brute_runs(rows, 5, 86_400_000)
    assert got == exp_starts
    assert got[1] == (5, 1)
    assert sum(m for c, m in got.values() if True) >= 1 + 3 + 6
    matches = repeated_within_matches(df, ["uid"], "ts", "log_id", pos, 5, 86_400_000)
    assert {(r.start_log_id, r.end_log_id, r.rows_in_match) for r in matches.collect()} == exp_matches


def test_matches_across_blocks_of_ends(spark, monkeypatch):
    monkeypatch.setattr(patterns, "ENDS_PER_BLOCK", 4)
    rows = [(uid, 1.0, t * 5_000_000, i) for uid, first in [("a", 0), (None, 100), ("b", 200)] for t, i in enumerate(range(first, first + 40))]
    df = spark.createDataFrame(rows, "uid string, money double, ts long, log_id long")
    matches = repeated_within_matches(df, ["uid"], "ts", "log_id", F.col("money") > 0, 5, 86_400_000)
    got = [(r.start_log_id, r.end_log_id, r.rows_in_match) for r in matches.collect()]
    assert sorted(got) == sorted(_brute_runs(rows, 5, 86_400_000)[1])
    # Matches grow with the square of a run, so they are made after the join and never shuffled.
    plan = matches._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
