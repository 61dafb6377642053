"""The ordered scan against a plain per-key loop, with hot keys forced to split."""

import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.operators.sequence import ordered_scan, ordered_scans


def _rows(seed, n=1500):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", None, "c"])
        ts = rnd.randint(-50, 300)  # many ties in the blocking column
        val = rnd.choice([None, 0, 1, 2, -7, 10, 2**40])
        rows.append((i, key, ts, val))
    return rows


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=["id", "k", "ts", "v"]).sort_values(["ts", "id"])
    out = {}
    for _, g in pdf.groupby(pdf.k.fillna("\0"), sort=False):
        ids, vs = g.id.tolist(), [None if pd.isna(x) else int(x) for x in g.v.tolist()]
        for i, rid in enumerate(ids):
            seen = [x for x in vs[: i + 1] if x is not None]
            before = [x for x in vs[:i] if x is not None]
            later = [x for x in vs[i + 1:] if x is not None]
            out[rid] = dict(
                p1=vs[i - 1] if i >= 1 else None,
                p2=vs[i - 2] if i >= 2 else None,
                pid3=ids[i - 3] if i >= 3 else None,
                s=sum(seen) if seen else None,
                c=len(seen),
                mx=max(seen) if seen else None,
                pm=max(before) if before else None,
                nx=later[0] if later else None,
                pos=i,
                rem=len(ids) - i - 1,
            )
    return out


@pytest.mark.parametrize("block_rows,seed", [(10**9, 1), (40, 2), (7, 3)])
def test_ordered_scan_matches_loop(spark, block_rows, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "id long, k string, ts long, v long")
    got = ordered_scan(
        df, ["k"], ["ts", "id"],
        lags={"p1": ("v", 1), "p2": ("v", 2), "pid3": ("id", 3)},
        running={"s": ("sum", "v"), "c": ("count", "v"), "mx": ("max", "v")},
        prior={"pm": ("max", "v")},
        following={"nx": "v"},
        position="pos", remaining="rem", block_rows=block_rows,
    ).collect()
    exp = _expected(rows)
    assert len(got) == len(rows)
    for r in got:
        e = exp[r["id"]]
        assert {k: r[k] for k in e} == e, r["id"]


def test_global_sequence_without_keys(spark):
    rows = [(i, i % 13, i * 3 % 17) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, ts long, v long")
    got = {r["id"]: r["run"] for r in ordered_scan(df, [], ["ts", "id"], running={"run": ("max", "v")}, block_rows=9).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    best = None
    for rid, _, v in ordered:
        best = v if best is None else max(best, v)
        assert got[rid] == best


def test_bursty_hot_key_blocks_stay_near_the_limit(spark):
    from tidepool.operators.sequence import assign_blocks

    # Half of the hot key's rows fall in a tenth of its time range.
    burst = [(i, "hot", 1000 + i * 25) for i in range(4000)]
    spread = [(4000 + i, "hot", i * 250) for i in range(4000)]
    cold = [(9000 + i, f"k{i % 7}", i) for i in range(300)]
    df = spark.createDataFrame(burst + spread + cold, "id long, k string, ts long")
    blocks = assign_blocks(df, ["k"], "ts", 500)
    sizes = [r["count"] for r in blocks.where("k = 'hot'").groupBy("__tp_blk").count().collect()]
    assert sum(sizes) == 8000
    # At most the limit plus one cell of rows, far below the 2,500 of equal-width blocks.
    assert max(sizes) <= 2 * 500
    assert blocks.where("k != 'hot'").where("__tp_blk != 0 OR __tp_split").count() == 0


def _partition_sizes(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_partitions_stay_even_with_many_hot_blocks(spark):
    """Even when no plan is adapted at run time."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(60_000).select("id", F.expr("CASE WHEN id % 2 = 0 THEN -1 ELSE id % 5000 END AS k"), F.col("id").alias("ts"))
        sizes = _partition_sizes(ordered_scan(rows, ["k"], ["ts"], lags={"before": ("id", 1)}, block_rows=100))
        assert sum(sizes) == 60_000
        assert max(sizes) <= 2 * 60_000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_sequence_of_all_rows_uses_several_tasks(spark):
    rows = spark.range(100_000).withColumn("ts", F.col("id") * 7 % 1000)
    scanned = ordered_scan(rows, [], ["ts", "id"], position="pos").persist()
    assert max(_partition_sizes(scanned)) <= 50_000
    assert scanned.agg(F.sum("pos"), F.count_distinct("pos"), F.max("pos")).first()[:] == (99_999 * 50_000, 100_000, 99_999)
    scanned.unpersist()


def test_ordered_scan_with_tiny_blocks(spark):
    rows = _rows(4, n=800)
    df = spark.createDataFrame(rows, "id long, k string, ts long, v long")
    got = ordered_scan(
        df, ["k"], ["ts", "id"], lags={"p1": ("v", 1), "p2": ("v", 2)}, running={"s": ("sum", "v")},
        following={"nx": "v"}, position="pos", block_rows=5,
    ).collect()
    exp = _expected(rows)
    for r in got:
        e = exp[r["id"]]
        assert (r.p1, r.p2, r.s, r.nx, r.pos) == (e["p1"], e["p2"], e["s"], e["nx"], e["pos"]), r["id"]


def test_later_steps_repeat_only_split_keys(spark):
    """A key of null is split like any other; keys of few rows are not sorted again for what blocks inherit."""
    df = spark.range(200).selectExpr("if(id < 150, null, id) AS k", "id AS seq")
    number = lambda d: d.withColumn("new", (F.col("prev").isNull() | (F.col("seq") % 10 == 0)).cast("int"))
    steps = [(None, {"lags": {"prev": ("seq", 1)}}), (number, {"running": {"session": ("sum", "new")}})]
    out = ordered_scans(df, ["k"], ["seq"], steps, block_rows=25)
    assert sorted((r.seq, r.session) for r in out.collect()) == [(i, i // 10 + 1 if i < 150 else 1) for i in range(200)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Join LeftOuter, \(k#\w+ <=> __tp_k0", plan)) == 1
