"""Jobs over the login, payment and spend logs.

Every log may redeliver an event as an exact copy under the same ``log_id``;
each job counts an event once.  Event time is ``ts_ms`` (epoch ms), with
``log_id`` breaking ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefn import utc_day_of_ms, utc_day_of_ts, window_start_ms
from tidepool.operators.dedup import first_delivery
from tidepool.operators.lateness import arrival_watermark, is_late
from tidepool.operators.patterns import (
    consecutive_pairs,
    followed_by,
    repeated_within_matches,
    repeated_within_starts,
)
from tidepool.operators.sequence import ordered_scan
from tidepool.operators.windows import sessions
from tidepool.sources.tables import read_table

FAIL_GAP_MS = 5_000
PAY_WITHIN_MS = 600_000
PAYS_AFTER_MS = 600_000
BURST_WITHIN_MS = 86_400_000
BURST_MIN_SPENDS = 5
LOGIN_BURST_GAP_MS = 10_000
OUT_OF_ORDER_MS = 500
HOUR_MS = 3_600_000


LOGIN_COLS = ["log_id", "user_id", "state", "ts_ms"]
PAY_COLS = ["log_id", "order_id", "state", "ts_ms"]
SPEND_COLS = ["log_id", "uid", "money", "ts_ms"]


def _events(spark: SparkSession, data_dir: str, name: str, key: str | None, cols: list[str]) -> DataFrame:
    """One row per event of a log, projected to ``cols`` (which include
    ``log_id``) before copies are dropped, so the scan reads only those."""
    df = first_delivery(read_table(spark, data_dir, name).select(*cols))
    return df.where(F.col(key).isNotNull()) if key else df


# ---------------------------------------------------------------- logins

def fail_pairs(logins: DataFrame) -> DataFrame:
    """Directly consecutive failed logins of a user less than 5 s apart."""
    is_fail = F.col("state") == F.lit("fail")
    pairs = consecutive_pairs(logins, ["user_id"], ["ts_ms", "log_id"], is_fail, is_fail, "ts_ms", FAIL_GAP_MS)
    return pairs.select("user_id", "first_log_id", "second_log_id", "first_ts_ms", "second_ts_ms")


def consecutive_fail_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of directly consecutive failed logins of a user less than 5 s apart."""
    return fail_pairs(_events(spark, data_dir, "login_log", "user_id", LOGIN_COLS))


CONSECUTIVE_FAIL_LOGINS_SQL = """
WITH d AS (SELECT DISTINCT * FROM login_log WHERE user_id IS NOT NULL),
o AS (SELECT user_id, log_id, ts_ms, state,
             lag(log_id) OVER w AS pl, lag(ts_ms) OVER w AS pt, lag(state) OVER w AS ps
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, log_id))
SELECT user_id, pl AS first_log_id, log_id AS second_log_id, pt AS first_ts_ms, ts_ms AS second_ts_ms
FROM o WHERE ps = 'fail' AND state = 'fail' AND ts_ms - pt < 5000
"""


def login_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's login attempts in bursts split by gaps of more than 10 s."""
    logins = _events(spark, data_dir, "login_log", "user_id", LOGIN_COLS)
    bursts = sessions(
        logins, ["user_id"], ["ts_ms", "log_id"], "ts_ms", LOGIN_BURST_GAP_MS,
        aggs=[
            F.count_if(F.col("state") == F.lit("fail")).alias("fails"),
            F.count_if(F.col("state") == F.lit("success")).alias("successes"),
        ],
    )
    return bursts.select(
        "user_id",
        F.col("session_start_ms").alias("burst_start_ms"),
        F.col("session_end_ms").alias("burst_end_ms"),
        F.col("n").alias("attempts"),
        "fails",
        "successes",
    )


LOGIN_BURST_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM login_log WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 10000 THEN 1 ELSE 0 END AS nb
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, log_id)),
s AS (SELECT *, sum(nb) OVER (PARTITION BY user_id ORDER BY ts_ms, log_id ROWS UNBOUNDED PRECEDING) AS b FROM f)
SELECT user_id, min(ts_ms) AS burst_start_ms, max(ts_ms) + 10000 AS burst_end_ms, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE state = 'fail')::BIGINT AS fails,
       count(*) FILTER (WHERE state = 'success')::BIGINT AS successes
FROM s GROUP BY user_id, b
"""


def login_alert_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed-login alert with the user's next login result, last shop action and payments soon after, for triage.

    Alerts and actions form one sequence per user: a probe at the alert reads the last action so far, and the
    payments up to 10 minutes later are a running count at a second probe less that at the first. No range is joined.
    """
    logins = _events(spark, data_dir, "login_log", "user_id", LOGIN_COLS)
    followed = ordered_scan(logins.withColumn("_this", F.struct("state")), ["user_id"], ["ts_ms", "log_id"], following={"next": "_this"})
    is_fail = F.col("state") == F.lit("fail")
    pairs = consecutive_pairs(followed, ["user_id"], ["ts_ms", "log_id"], is_fail, is_fail, "ts_ms", FAIL_GAP_MS, carry=["next"])
    alerts = pairs.select(
        "user_id", "first_log_id", F.col("second_ts_ms").alias("alert_ts_ms"), F.col("second_next.state").alias("next_login_state")
    )
    actions = read_table(spark, data_dir, "user_actions").where(F.col("user_id").isNotNull()).select(
        "user_id", "ts_ms", F.lit(0).alias("probe"), F.col("seq").alias("id"), F.struct("ts_ms", "seq", "action").alias("act"),
        F.when(F.col("action") == "pay", 1).alias("pay"),
    )
    at = lambda ms, probe: F.struct((F.col("alert_ts_ms") + ms).alias("ts_ms"), F.lit(probe).alias("probe"))
    probes = alerts.select("*", F.inline(F.array(at(0, 1), at(PAYS_AFTER_MS - 1, 2)))).withColumn("id", F.col("first_log_id"))
    merged = actions.unionByName(probes, allowMissingColumns=True)
    read = ordered_scan(merged, ["user_id"], ["ts_ms", "probe", "id"], running={"last": ("max", "act"), "pays": ("count", "pay")})
    first = F.col("probe") == 1
    return read.where(F.col("probe") > 0).groupBy("user_id", "first_log_id", "alert_ts_ms", "next_login_state").agg(
        F.max(F.when(first, F.col("last.seq"))).alias("last_seq"),
        F.max(F.when(first, F.col("last.action"))).alias("last_action"),
        F.sum(F.when(first, -F.col("pays")).otherwise(F.col("pays"))).alias("pays_after"),
    )


LOGIN_ALERT_CONTEXT_SQL = """
WITH d AS (SELECT DISTINCT * FROM login_log WHERE user_id IS NOT NULL),
o AS (SELECT user_id, ts_ms, state, lag(log_id) OVER w AS pl, lag(ts_ms) OVER w AS pt, lag(state) OVER w AS ps, lead(state) OVER w AS ns
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, log_id)),
a AS (SELECT user_id, pl AS first_log_id, ts_ms AS alert_ts_ms, ns AS next_login_state
      FROM o WHERE ps = 'fail' AND state = 'fail' AND ts_ms - pt < 5000)
SELECT a.user_id, first_log_id, alert_ts_ms, any_value(next_login_state) AS next_login_state,
       max(CASE WHEN u.ts_ms <= alert_ts_ms THEN (u.ts_ms, seq) END)[2] AS last_seq,
       arg_max(struct_pack(v := action), CASE WHEN u.ts_ms <= alert_ts_ms THEN (u.ts_ms, seq) END).v AS last_action,
       count(*) FILTER (WHERE action = 'pay' AND u.ts_ms > alert_ts_ms AND u.ts_ms - alert_ts_ms < 600000)::BIGINT AS pays_after
FROM a LEFT JOIN user_actions u ON u.user_id = a.user_id GROUP BY ALL
"""


# ---------------------------------------------------------------- orders

def payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments to check or refund: paid without an order, paid again, or paid after the order was cancelled.

    At one moment, a creation comes before a payment and a cancellation after it.
    """
    rank = F.when(F.col("state") == "create", 0).when(F.col("state") == "pay", 1).when(F.col("state") == "cancel", 2)
    events = _events(spark, data_dir, "pay_log", "order_id", PAY_COLS).withColumn("rank", rank).where(F.col("rank").isNotNull())
    times = {name: F.when(F.col("state") == name, F.col("ts_ms")) for name in ("create", "pay", "cancel")}
    seen = ordered_scan(
        events.withColumns(times), ["order_id"], ["ts_ms", "rank", "log_id"],
        prior={"created": ("max", "create"), "cancelled": ("max", "cancel"), "pays": ("count", "pay")},
    )
    audited = seen.where(F.col("state") == "pay").select(
        "order_id", F.col("log_id").alias("pay_log_id"), F.col("ts_ms").alias("pay_ts_ms"),
        F.col("created").isNull().alias("not_created"),
        (F.coalesce("pays", F.lit(0)) > 0).alias("repeated"),
        (F.col("cancelled").isNotNull() & F.coalesce(F.col("created") <= F.col("cancelled"), F.lit(True))).alias("after_cancel"),
    )
    return audited.where("not_created OR repeated OR after_cancel")


PAYMENT_AUDIT_SQL = """
WITH e AS (SELECT DISTINCT * FROM pay_log WHERE order_id IS NOT NULL),
p AS (SELECT order_id, log_id AS pay_log_id, ts_ms AS pay_ts_ms,
        NOT EXISTS (FROM e c WHERE c.order_id = p.order_id AND c.state = 'create' AND c.ts_ms <= p.ts_ms) AS not_created,
        EXISTS (FROM e c WHERE c.order_id = p.order_id AND c.state = 'pay' AND (c.ts_ms, c.log_id) < (p.ts_ms, p.log_id)) AS repeated,
        (SELECT max(ts_ms) FROM e c WHERE c.order_id = p.order_id AND c.state = 'cancel' AND c.ts_ms < p.ts_ms) AS cancelled
      FROM e p WHERE state = 'pay'),
r AS (SELECT * EXCLUDE (cancelled), cancelled IS NOT NULL AND NOT EXISTS (
        FROM e c WHERE c.order_id = p.order_id AND c.state = 'create' AND c.ts_ms > cancelled AND c.ts_ms <= pay_ts_ms) AS after_cancel FROM p)
FROM r WHERE not_created OR repeated OR after_cancel
"""


def classify_creates(pays: DataFrame) -> DataFrame:
    """Every order creation with the first later payment of its order.

    ``matched`` when that payment comes less than 600 s later; otherwise the
    creation timed out.  Other states are skipped without breaking the pairing.
    """
    out = followed_by(
        pays.select("order_id", "log_id", "ts_ms", "state"),
        ["order_id"], ["ts_ms", "log_id"],
        F.col("state") == F.lit("create"), F.col("state") == F.lit("pay"),
        "ts_ms", PAY_WITHIN_MS, ["log_id", "ts_ms"],
    )
    return out.select(
        "order_id",
        F.col("log_id").alias("create_log_id"),
        F.col("ts_ms").alias("create_ts_ms"),
        F.col("end_log_id").alias("pay_log_id"),
        F.col("end_ts_ms").alias("pay_ts_ms"),
        "matched",
    )


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order creations with the first later payment of the order, when it came within 600 s."""
    c = classify_creates(_events(spark, data_dir, "pay_log", "order_id", PAY_COLS))
    return c.where("matched").drop("matched")


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order creations without a payment within 600 s (the end of input times out the rest)."""
    c = classify_creates(_events(spark, data_dir, "pay_log", "order_id", PAY_COLS))
    return c.where(~F.col("matched")).select(
        "order_id", "create_log_id", "create_ts_ms", (F.col("create_ts_ms") + F.lit(PAY_WITHIN_MS)).alias("timeout_ts_ms")
    )


def payment_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and timed-out creations per hour of creation time."""
    c = classify_creates(_events(spark, data_dir, "pay_log", "order_id", PAY_COLS))
    hourly = c.groupBy(window_start_ms(F.col("create_ts_ms"), HOUR_MS).alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count_if("matched").alias("paid"),
        F.count_if(~F.col("matched")).alias("timed_out"),
    )
    return hourly.withColumn("paid_share", F.col("paid") / F.col("creates"))


_CLASSIFIED_SQL = """
WITH d AS (SELECT DISTINCT * FROM pay_log WHERE order_id IS NOT NULL),
n AS (SELECT *,
        first_value(CASE WHEN state = 'pay' THEN ts_ms END IGNORE NULLS) OVER w AS pay_ts,
        first_value(CASE WHEN state = 'pay' THEN log_id END IGNORE NULLS) OVER w AS pay_id
      FROM d WINDOW w AS (PARTITION BY order_id ORDER BY ts_ms, log_id
                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
c AS (SELECT order_id, log_id AS create_log_id, ts_ms AS create_ts_ms, pay_id AS pay_log_id, pay_ts AS pay_ts_ms,
             coalesce(pay_ts - ts_ms < 600000, false) AS matched
      FROM n WHERE state = 'create')
"""

PAID_ORDERS_SQL = _CLASSIFIED_SQL + """
SELECT order_id, create_log_id, create_ts_ms, pay_log_id, pay_ts_ms FROM c WHERE matched
"""

UNPAID_ORDERS_SQL = _CLASSIFIED_SQL + """
SELECT order_id, create_log_id, create_ts_ms, create_ts_ms + 600000 AS timeout_ts_ms FROM c WHERE NOT matched
"""

PAYMENT_OUTCOMES_HOURLY_SQL = _CLASSIFIED_SQL + """
SELECT create_ts_ms - (create_ts_ms % 3600000 + 3600000) % 3600000 AS hour_start_ms,
       count(*)::BIGINT AS creates, count(*) FILTER (WHERE matched)::BIGINT AS paid,
       count(*) FILTER (WHERE NOT matched)::BIGINT AS timed_out,
       (count(*) FILTER (WHERE matched))::DOUBLE / count(*) AS paid_share
FROM c GROUP BY 1
"""


# ---------------------------------------------------------------- spends

def positive_spend():
    """A spend counts when money is a positive number (not null, not NaN)."""
    return (F.col("money") > F.lit(0.0)) & ~F.isnan(F.col("money"))


def spend_burst_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spends starting five or more positive spends of an account within 24 h, with match counts."""
    spends = _events(spark, data_dir, "money_log", None, SPEND_COLS)
    return repeated_within_starts(
        spends, ["uid"], "ts_ms", "log_id", positive_spend(), BURST_MIN_SPENDS, BURST_WITHIN_MS
    ).select("uid", "start_log_id", "start_ts_ms", "qualifying_rows", "matches")


def spend_burst_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of five or more positive spends within 24 h, one row per (start, length)."""
    spends = _events(spark, data_dir, "money_log", None, SPEND_COLS)
    return repeated_within_matches(
        spends, ["uid"], "ts_ms", "log_id", positive_spend(), BURST_MIN_SPENDS, BURST_WITHIN_MS
    ).select("uid", "start_log_id", "end_log_id", "end_ts_ms", "rows_in_match")


def daily_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's positive spends per UTC day: count, sum and maximum."""
    spends = _events(spark, data_dir, "money_log", None, SPEND_COLS).where(positive_spend())
    return spends.groupBy("uid", utc_day_of_ms(F.col("ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("spends"), F.sum("money").alias("total"), F.max("money").alias("largest")
    )


_QUALIFYING_SQL = """
WITH q AS (SELECT DISTINCT log_id, uid, ts_ms FROM money_log WHERE money > 0 AND NOT isnan(money)),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts_ms, log_id) AS rn FROM q),
c AS (SELECT s.uid, s.log_id, s.ts_ms, s.rn, count(*) AS run
      FROM r s JOIN r e ON e.uid = s.uid AND e.rn >= s.rn AND e.ts_ms - s.ts_ms < 86400000
      GROUP BY ALL)
"""

SPEND_BURST_STARTS_SQL = _QUALIFYING_SQL + """
SELECT uid, log_id AS start_log_id, ts_ms AS start_ts_ms, run::BIGINT AS qualifying_rows, (run - 4)::BIGINT AS matches
FROM c WHERE run >= 5
"""

SPEND_BURST_MATCHES_SQL = _QUALIFYING_SQL + """
SELECT c.uid, c.log_id AS start_log_id, e.log_id AS end_log_id, e.ts_ms AS end_ts_ms, (e.rn - c.rn + 1)::INT AS rows_in_match
FROM c JOIN r e ON e.uid = c.uid AND e.rn >= c.rn + 4 AND e.rn <= c.rn + c.run - 1
WHERE c.run >= 5
"""

DAILY_SPEND_TOTALS_SQL = """
SELECT uid, (DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER)) AS day,
       count(*)::BIGINT AS spends, sum(money) AS total, max(money) AS largest
FROM (SELECT DISTINCT * FROM money_log) WHERE money > 0 AND NOT isnan(money)
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- all logs

def _arrivals(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = read_table(spark, data_dir, name).select("log_id", "ts_ms", "arrived_at")
    return first_delivery(rows).select(F.lit(name).alias("source"), "log_id", "ts_ms", "arrived_at")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and arrival day: events, late events and their greatest lateness.

    An event is late when its time is at or below the log's watermark before
    it: the greatest event time that arrived earlier, minus 500 ms.
    """
    logs = _arrivals(spark, data_dir, "login_log").unionByName(_arrivals(spark, data_dir, "pay_log")).unionByName(
        _arrivals(spark, data_dir, "money_log")
    )
    marked = arrival_watermark(logs, ["source"], ["arrived_at", "log_id"], "ts_ms", OUT_OF_ORDER_MS)
    late = is_late("ts_ms", "watermark_ms")
    return marked.groupBy("source", utc_day_of_ts(F.col("arrived_at")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.max(F.when(late, F.col("watermark_ms") - F.col("ts_ms"))).alias("max_lateness_ms"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH u AS (SELECT DISTINCT 'login_log' AS source, log_id, ts_ms, arrived_at FROM login_log
           UNION ALL SELECT DISTINCT 'pay_log', log_id, ts_ms, arrived_at FROM pay_log
           UNION ALL SELECT DISTINCT 'money_log', log_id, ts_ms, arrived_at FROM money_log),
w AS (SELECT *, max(ts_ms) OVER (PARTITION BY source ORDER BY arrived_at, log_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 500 AS wm FROM u)
SELECT source, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE ts_ms <= wm)::BIGINT AS late_events,
       max(wm - ts_ms) FILTER (WHERE ts_ms <= wm) AS max_lateness_ms
FROM w GROUP BY 1, 2
"""


def connect_log_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login and order events mapped to one shape and merged, every row kept."""
    logins = read_table(spark, data_dir, "login_log").select(
        F.lit("login").alias("source"), "log_id", F.col("user_id").alias("entity_id"), "state", "ts_ms"
    )
    orders = read_table(spark, data_dir, "pay_log").select(
        F.lit("pay").alias("source"), "log_id", F.col("order_id").alias("entity_id"), "state", "ts_ms"
    )
    return logins.unionByName(orders)


CONNECT_LOG_STREAMS_SQL = """
SELECT 'login' AS source, log_id, user_id AS entity_id, state, ts_ms FROM login_log
UNION ALL
SELECT 'pay', log_id, order_id, state, ts_ms FROM pay_log
"""


def payment_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of creation: paid creations and the milliseconds from create to payment.

    Uses the same pairing as ``paid_orders``; the median is exact (the
    percentile of each hour's paid creations).
    """
    c = classify_creates(_events(spark, data_dir, "pay_log", "order_id", PAY_COLS)).where("matched")
    latency = F.col("pay_ts_ms") - F.col("create_ts_ms")
    return c.groupBy(window_start_ms(F.col("create_ts_ms"), HOUR_MS).alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("paid"),
        F.min(latency).alias("min_latency_ms"),
        F.percentile(latency, 0.5).alias("median_latency_ms"),
        F.max(latency).alias("max_latency_ms"),
    )


PAYMENT_LATENCY_HOURLY_SQL = _CLASSIFIED_SQL + """
SELECT create_ts_ms - (create_ts_ms % 3600000 + 3600000) % 3600000 AS hour_start_ms, count(*)::BIGINT AS paid,
       min(pay_ts_ms - create_ts_ms) AS min_latency_ms,
       quantile_cont(pay_ts_ms - create_ts_ms, 0.5) AS median_latency_ms,
       max(pay_ts_ms - create_ts_ms) AS max_latency_ms
FROM c WHERE matched GROUP BY 1
"""
