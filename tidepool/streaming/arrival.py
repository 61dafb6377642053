"""Keyed patterns in arrival order on streams, split like batch scans.

Each micro-batch is processed with the ordered scan, so a key holding a large
share of a batch is still spread over many tasks.  Per-key state is one row:
the key's last row, plus ``weight``, the number of rows it stands for.  The
state row is merged into the key's sequence ahead of the new rows; a running
sum of weights gives every new row its position in the whole stream, so pairs
and groups continue across micro-batches and restarts.  These patterns run
under ``EventTimeJob`` with no lateness (``delay_ms=None``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.chunks import truncated_half
from tidepool.operators.rules import match_rules
from tidepool.operators.sequence import ordered_scan
from tidepool.streaming.event_time import Pattern

ACTIONS_INPUT = "user_id bigint, seq bigint, action string, ts_ms bigint, arrived_at timestamp"
METRICS_INPUT = "metric_key bigint, metric_value bigint, kts timestamp, part_no int, msg_offset bigint"
RULES_SCHEMA = "rule_id bigint, first_action string, second_action string, valid_from_ms bigint"
METRICS_INPUT_COLS = ["metric_key", "metric_value", "kts", "part_no", "msg_offset"]
METRICS_STATE = METRICS_INPUT + ", weight bigint, is_ctx boolean"


def _last_rows(pool: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """The last row of each key (partial aggregation: a hot key is combined map-side)."""
    last = pool.groupBy(*keys).agg(F.max(F.struct(*order, *[c for c in cols if c not in order])).alias("_r"))
    return last.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def rule_pattern(rules_path: str) -> Pattern:
    """Neighbouring actions of a user against the rule in force; the rule table
    at ``rules_path`` is read again on every micro-batch."""
    state = ACTIONS_INPUT + ", is_ctx boolean"
    output = "user_id bigint, rule_id bigint, first_seq bigint, second_seq bigint, second_ts_ms bigint"
    order = ["arrived_at", "seq"]

    def step(st, batch, wm, final):
        fresh = batch.where(F.col("user_id").isNotNull()).select(
            "user_id", "seq", "action", "ts_ms", "arrived_at", F.lit(False).alias("is_ctx")
        )
        pool = st.unionByName(fresh)
        lags = {"prev_seq": ("seq", 1), "prev_action": ("action", 1)}
        scanned = ordered_scan(pool, ["user_id"], order, lags=lags, position="_pos")
        pairs = scanned.where((F.col("_pos") > 0) & ~F.col("is_ctx"))
        rules = batch.sparkSession.read.schema(RULES_SCHEMA).parquet(rules_path)
        matched = match_rules(pairs, rules, "prev_action", "action", "ts_ms").select(
            "user_id", "rule_id", F.col("prev_seq").alias("first_seq"), F.col("seq").alias("second_seq"),
            F.col("ts_ms").alias("second_ts_ms"),
        )
        last = _last_rows(pool, ["user_id"], order, ["seq", "action", "ts_ms", "arrived_at"])
        return matched, last.withColumn("is_ctx", F.lit(True))

    return Pattern(ACTIONS_INPUT, state, output, step)


def _weighted(st: DataFrame, batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """State rows (weight = rows so far) then new rows (weight 1), with ``pos``:
    the row's 0-based position in the key's whole stream.  Persisted: both the
    emitted rows and the new state are read from it."""
    fresh = batch.select(*[F.col(c) for c in st.columns if c not in ("weight", "is_ctx")],
                         F.lit(1).cast("long").alias("weight"), F.lit(False).alias("is_ctx"))
    pool = st.unionByName(fresh)
    scanned = ordered_scan(pool, [key], order, running={"_w": ("sum", "weight")},
                           lags={"prev_value": ("metric_value", 1), "prev_offset": ("msg_offset", 1),
                                 "prev_key": ("metric_key", 1)})
    return scanned.withColumn("pos", F.col("_w") - 1).drop("_w").persist()


def _carry(scanned: DataFrame, key: str, order: list[str]) -> DataFrame:
    """New state: each key's last row, weighing all its rows so far; its value
    is kept only while it waits for a partner (odd count)."""
    last = _last_rows(scanned, [key], order, [c for c in METRICS_INPUT_COLS if c != key] + ["pos"])
    total = F.col("pos") + 1
    return last.select(
        key, *[c for c in METRICS_INPUT_COLS if c not in (key, "metric_value")],
        F.when(total % 2 == 1, F.col("metric_value")).alias("metric_value"),
        total.cast("long").alias("weight"), F.lit(True).alias("is_ctx"),
    )


def pair_mean_pattern() -> Pattern:
    """Integer mean of each consecutive pair of a key's values in arrival order."""
    order = ["kts", "part_no", "msg_offset"]
    output = "metric_key bigint, chunk_no bigint, average bigint, part_no int, msg_offset bigint"

    def step(st, batch, wm, final):
        scanned = _weighted(st, batch.select(*METRICS_INPUT_COLS), "metric_key", order)
        second = scanned.where(~F.col("is_ctx") & (F.col("pos") % 2 == 1))
        means = second.select(
            "metric_key", F.floor(F.col("pos") / 2).cast("long").alias("chunk_no"),
            truncated_half(F.col("prev_value"), F.col("metric_value")).alias("average"),
            "part_no", "msg_offset",
        )
        return means, _carry(scanned, "metric_key", order), [scanned]

    return Pattern(METRICS_INPUT, METRICS_STATE, output, step)


def moving_average_pattern(size: int = 3) -> Pattern:
    """On every message, the mean of its key's last ``size`` values; the state has the last ``size - 1`` rows of each key."""
    order = ["kts", "part_no", "msg_offset"]
    output = "part_no int, msg_offset bigint, metric_key bigint, metric_value bigint, n int, average double"
    before = [f"_before{k}" for k in range(1, size)]

    def step(st, batch, wm, final):
        pool = st.withColumn("is_ctx", F.lit(True)).unionByName(batch.select(*METRICS_INPUT_COLS, F.lit(False).alias("is_ctx")))
        lags = {name: ("metric_value", k) for k, name in enumerate(before, 1)}
        scanned = ordered_scan(pool, ["metric_key"], order, lags=lags, remaining="_left").persist()
        window = F.array_compact(F.array("metric_value", *before))
        total = F.aggregate(window, F.lit(0).cast("decimal(38,0)"), lambda t, v: (t + v).cast("decimal(38,0)"))
        means = scanned.where(~F.col("is_ctx")).select(
            "part_no", "msg_offset", "metric_key", "metric_value", F.size(window).alias("n"),
            (total.cast("double") / F.size(window)).alias("average"),
        )
        return means, scanned.where(F.col("_left") < size - 1).select(*METRICS_INPUT_COLS), [scanned]

    return Pattern(METRICS_INPUT, METRICS_INPUT, output, step)


def groups_of_two_pattern() -> Pattern:
    """A partition's records released in complete groups of two, by offset."""
    order = ["msg_offset"]
    output = "part_no int, msg_offset bigint, metric_key bigint, metric_value bigint, group_no bigint"

    def step(st, batch, wm, final):
        scanned = _weighted(st, batch.select(*METRICS_INPUT_COLS), "part_no", order)
        second = scanned.where(~F.col("is_ctx") & (F.col("pos") % 2 == 1))
        group = F.floor(F.col("pos") / 2).cast("long")
        pair = F.array(
            F.struct(F.col("prev_offset").alias("msg_offset"), F.col("prev_key").alias("metric_key"),
                     F.col("prev_value").alias("metric_value")),
            F.struct("msg_offset", "metric_key", "metric_value"),
        )
        released = second.select("part_no", group.alias("group_no"), F.explode(pair).alias("r")).select(
            "part_no", "r.msg_offset", "r.metric_key", "r.metric_value", "group_no"
        )
        return released, _carry_group(scanned), [scanned]

    return Pattern(METRICS_INPUT, METRICS_STATE, output, step)


def _carry_group(scanned: DataFrame) -> DataFrame:
    """New state: each partition's last record, weighing all its records so
    far; the record itself is kept only while it waits for a partner."""
    last = _last_rows(scanned, ["part_no"], ["msg_offset"], ["metric_key", "metric_value", "kts", "msg_offset", "pos"])
    total = F.col("pos") + 1
    pending = total % 2 == 1
    return last.select(
        F.when(pending, F.col("metric_key")).alias("metric_key"),
        F.when(pending, F.col("metric_value")).alias("metric_value"),
        "kts", "part_no", "msg_offset", total.cast("long").alias("weight"), F.lit(True).alias("is_ctx"),
    )
