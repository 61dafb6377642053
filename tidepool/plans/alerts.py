"""Alert jobs on the event logs and the ticks topic, with exact lateness.

Each reads its table as a stream, drops redelivered copies, and runs an
``EventTimeJob`` (see ``tidepool.streaming.event_time``): late rows go to a
late output, alerts to an output table, and a stop and restart neither loses
nor repeats an alert.  ``end_of_input`` declares the stream finished, which
flushes what is still buffered (pending creations time out).  With a trigger a
job keeps running and is returned as a ``RunningJob``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefn import window_start_ms
from tidepool.operators.dedup import first_delivery
from tidepool.operators.messages import parse_ticks
from tidepool.plans.logs import CONSECUTIVE_FAIL_LOGINS_SQL, fail_pairs
from tidepool.session import new_run_dir
from tidepool.sources.tables import stream_table
from tidepool.sources.topics import topic_records_of
from tidepool.streaming.event_time import (
    EventTimeJob,
    consecutive_fail_pattern,
    pay_timeout_pattern,
    sliding_window_pattern,
    spend_burst_pattern,
    tick_window_pattern,
)
from tidepool.streaming.runner import RunningJob, read_output

OUT_OF_ORDER_MS = 500
TICK_DELAY_MS = 3_000
ACTION_DELAY_MS = 3_000
WINDOW_MS, WINDOW_SLIDE_MS = 5_000, 2_000
LOG_ARRIVAL = ["arrived_at", "log_id"]


def _log_stream(spark: SparkSession, data_dir: str, name: str, cols: list[str], max_files: int | None) -> DataFrame:
    return first_delivery(stream_table(spark, data_dir, name, max_files).select(*cols, "arrived_at"))


def login_fail_alert_job(spark: SparkSession, data_dir: str, run_dir: str | None = None, trigger: str | None = None,
                         end_of_input: bool = True, max_files_per_trigger: int | None = None,
                         hold_ms: int | None = None) -> DataFrame | RunningJob:
    """Alerts on two consecutive failed logins of a user within 5 s, on a stream."""
    run = run_dir or new_run_dir(spark, "login_fail_alert_job")
    job = EventTimeJob(run, consecutive_fail_pattern(), LOG_ARRIVAL, "ts_ms", OUT_OF_ORDER_MS,
                       keep=["log_id", "user_id", "state", "ts_ms", "arrived_at"], hold_ms=hold_ms)
    return job.run(_log_stream(spark, data_dir, "login_log", ["log_id", "user_id", "state", "ts_ms"], max_files_per_trigger),
            trigger, end_of_input)


def login_alert_correction_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """What late rows change about the failed-login alerts: alerts to add and alerts to withdraw.

    Alerts go out without waiting for late rows, which land in the late output. Each run takes the files that
    have come since the last one, then judges all logins of the users with late rows again. The corrections are
    written as a whole to ``<run>/corrections/upto=<batch>``, so a repeated run neither loses nor doubles any.
    """
    run = run_dir or new_run_dir(spark, "login_alert_correction_job")

    def keep_logins(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.drop("arrived_at").write.mode("overwrite").parquet(f"{run}/logins/batch_id={batch_id}")
        return batch

    job = EventTimeJob(run, consecutive_fail_pattern(), LOG_ARRIVAL, "ts_ms", OUT_OF_ORDER_MS,
                       keep=["log_id", "user_id", "state", "ts_ms", "arrived_at"], prepare=keep_logins)
    alerts = job.run(_log_stream(spark, data_dir, "login_log", ["log_id", "user_id", "state", "ts_ms"], max_files_per_trigger))
    users = job.late_rows(spark, "user_id bigint").select("user_id").distinct()
    logins = read_output(spark, f"{run}/logins", "log_id bigint, user_id bigint, state string, ts_ms bigint")
    complete = fail_pairs(logins.join(users, "user_id", "left_semi"))
    sent = alerts.join(users, "user_id", "left_semi")
    # An alert on both sides adds up to nothing.
    both = complete.withColumn("side", F.lit(1)).unionByName(sent.withColumn("side", F.lit(-1)))
    changes = both.groupBy(*complete.columns).agg(F.sum("side").alias("side")).where("side <> 0")
    path = f"{run}/corrections/upto={job.last_batch(spark)}"
    changes.select((F.col("side") > 0).alias("is_add"), *complete.columns).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def order_pay_timeout_job(spark: SparkSession, data_dir: str, run_dir: str | None = None, trigger: str | None = None,
                          end_of_input: bool = True, max_files_per_trigger: int | None = None,
                          hold_ms: int | None = None) -> DataFrame | RunningJob:
    """Each order creation as paid (first later payment within 600 s) or timed out.

    Matches and timeouts are written to separate outputs (``outcome=paid`` and
    ``outcome=timeout``); the end of input times out pending creations.
    """
    run = run_dir or new_run_dir(spark, "order_pay_timeout_job")
    job = EventTimeJob(run, pay_timeout_pattern(), LOG_ARRIVAL, "ts_ms", OUT_OF_ORDER_MS,
                       keep=["log_id", "order_id", "state", "ts_ms", "arrived_at"], split_by="outcome", hold_ms=hold_ms)
    return job.run(_log_stream(spark, data_dir, "pay_log", ["log_id", "order_id", "state", "ts_ms"], max_files_per_trigger),
            trigger, end_of_input)


def spend_burst_alert_job(spark: SparkSession, data_dir: str, run_dir: str | None = None, trigger: str | None = None,
                          end_of_input: bool = True, max_files_per_trigger: int | None = None,
                          hold_ms: int | None = None) -> DataFrame | RunningJob:
    """Alerts on five or more positive spends of an account within 24 h, on a stream."""
    run = run_dir or new_run_dir(spark, "spend_burst_alert_job")
    job = EventTimeJob(run, spend_burst_pattern(), LOG_ARRIVAL, "ts_ms", OUT_OF_ORDER_MS,
                       keep=["log_id", "uid", "money", "ts_ms", "arrived_at"], hold_ms=hold_ms)
    return job.run(_log_stream(spark, data_dir, "money_log", ["log_id", "uid", "money", "ts_ms"], max_files_per_trigger),
            trigger, end_of_input)


def tick_window_job(spark: SparkSession, data_dir: str, run_dir: str | None = None, trigger: str | None = None,
                    end_of_input: bool = True, max_files_per_trigger: int | None = None,
                    hold_ms: int | None = None) -> DataFrame | RunningJob:
    """Per-probe 4 s window counts over the ticks topic with a 3 s watermark.

    Invalid ticks go to ``<run>/rejects`` with a reason; ticks whose window had closed go to
    the late output; each window is appended once the watermark closes it.
    """
    run = run_dir or new_run_dir(spark, "tick_window_job")
    records = topic_records_of(stream_table(spark, data_dir, "topic_records", max_files_per_trigger), "ticks")

    def split_rejects(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_ticks(batch)
        parsed.where(~F.col("valid")).select("part_no", "msg_offset", "kts", "value", "reason").write.mode("overwrite").parquet(
            f"{run}/rejects/batch_id={batch_id}"
        )
        return parsed.where("valid").select("part_no", "msg_offset", "kts", "probe", "event_ms")

    late_value = window_start_ms(F.col("event_ms"), 4_000) + F.lit(3_999)
    job = EventTimeJob(run, tick_window_pattern(), ["kts", "part_no", "msg_offset"], "event_ms", TICK_DELAY_MS,
                       late_value=late_value, keep=["part_no", "msg_offset", "probe", "event_ms"], prepare=split_rejects,
                       hold_ms=hold_ms)
    return job.run(records.select("part_no", "msg_offset", "kts", "value"), trigger, end_of_input)


def action_sliding_window_job(spark: SparkSession, data_dir: str, run_dir: str | None = None, trigger: str | None = None,
                              end_of_input: bool = True, max_files_per_trigger: int | None = None,
                              hold_ms: int | None = None) -> DataFrame | RunningJob:
    """Each user's actions in 5 s windows that slide every 2 s, closed by a 3 s watermark.

    An action can be late for one of its windows and still join the next; those late for all go to the late output.
    """
    run = run_dir or new_run_dir(spark, "action_sliding_window_job")
    actions = stream_table(spark, data_dir, "user_actions", max_files_per_trigger)
    last_window_end = window_start_ms(F.col("ts_ms"), WINDOW_SLIDE_MS) + F.lit(WINDOW_MS - 1)
    job = EventTimeJob(run, sliding_window_pattern(WINDOW_MS, WINDOW_SLIDE_MS), ["arrived_at", "seq"], "ts_ms", ACTION_DELAY_MS,
                       late_value=last_window_end, keep=["seq", "user_id", "action", "ts_ms", "arrived_at"], hold_ms=hold_ms)
    return job.run(actions.select("user_id", "seq", "action", "ts_ms", "arrived_at"), trigger, end_of_input)


ACTION_SLIDING_WINDOW_SQL = """
WITH w AS (SELECT *, max(ts_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
           FROM user_actions),
e AS (SELECT *, unnest(range(ts_ms - ts_ms % 2000 - 4000, ts_ms + 1, 2000)) AS ws FROM w WHERE user_id IS NOT NULL)
SELECT user_id, ws AS window_start_ms, ws + 5000 AS window_end_ms, count(*)::BIGINT AS n,
       list(action ORDER BY arrived_at, seq) AS actions
FROM e WHERE ts_ms < ws + 5000 AND (wm IS NULL OR ws + 4999 > wm) GROUP BY user_id, ws
"""


def _on_time_sql(table: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM {table}),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY arrived_at, log_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 500 AS wm FROM d),
ok AS (SELECT * EXCLUDE (wm) FROM w WHERE wm IS NULL OR ts_ms > wm)
"""


LOGIN_FAIL_ALERT_SQL = _on_time_sql("login_log") + """
, o AS (SELECT user_id, log_id, ts_ms, state,
               lag(log_id) OVER v AS pl, lag(ts_ms) OVER v AS pt, lag(state) OVER v AS ps
        FROM ok WHERE user_id IS NOT NULL WINDOW v AS (PARTITION BY user_id ORDER BY ts_ms, log_id))
SELECT user_id, pl AS first_log_id, log_id AS second_log_id, pt AS first_ts_ms, ts_ms AS second_ts_ms
FROM o WHERE ps = 'fail' AND state = 'fail' AND ts_ms - pt < 5000
"""

LOGIN_ALERT_CORRECTION_SQL = f"""
WITH a AS ({LOGIN_FAIL_ALERT_SQL}), b AS ({CONSECUTIVE_FAIL_LOGINS_SQL})
SELECT true AS is_add, * FROM (FROM b EXCEPT FROM a) UNION ALL SELECT false, * FROM (FROM a EXCEPT FROM b)
"""

ORDER_PAY_TIMEOUT_SQL = _on_time_sql("pay_log") + """
, n AS (SELECT *,
          first_value(CASE WHEN state = 'pay' THEN ts_ms END IGNORE NULLS) OVER v AS pay_ts,
          first_value(CASE WHEN state = 'pay' THEN log_id END IGNORE NULLS) OVER v AS pay_id
        FROM ok WHERE order_id IS NOT NULL
        WINDOW v AS (PARTITION BY order_id ORDER BY ts_ms, log_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT order_id, log_id AS create_log_id, ts_ms AS create_ts_ms,
       CASE WHEN pay_ts - ts_ms < 600000 THEN 'paid' ELSE 'timeout' END AS outcome,
       CASE WHEN pay_ts - ts_ms < 600000 THEN pay_id END AS pay_log_id
FROM n WHERE state = 'create'
"""

SPEND_BURST_ALERT_SQL = _on_time_sql("money_log") + """
, q AS (SELECT log_id, uid, ts_ms FROM ok WHERE money > 0 AND NOT isnan(money)),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts_ms, log_id) AS rn FROM q),
c AS (SELECT s.uid, s.log_id, s.ts_ms, count(*) AS run
      FROM r s JOIN r e ON e.uid = s.uid AND e.rn >= s.rn AND e.ts_ms - s.ts_ms < 86400000 GROUP BY ALL)
SELECT uid, log_id AS start_log_id, ts_ms AS start_ts_ms, run::BIGINT AS qualifying_rows, (run - 4)::BIGINT AS matches
FROM c WHERE run >= 5
"""
