"""One clean history of all event logs, by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefn import utc_day_of_ms
from tidepool.operators.dedup import first_delivery
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table
from tidepool.streaming.runner import read_output

#: (source, table, column of the entity)
LOGS = (("login", "login_log", "user_id"), ("pay", "pay_log", "order_id"), ("money", "money_log", "uid"))
EVENTS = "source string, log_id bigint, entity string, state string, money double, ts_ms bigint, arrived_at timestamp, reason string, day date"


def clean_state(state: Column) -> Column:
    """Without outer spaces and with A-Z lowered; other letters stay as they are."""
    return F.translate(F.trim(state), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def logged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events of all logs in one shape with their original fields, each once, and the ``reason`` of bad ones."""
    logs = []
    for source, table, entity in LOGS:
        state, money = ("string(null)", "money") if source == "money" else ("state", "double(null)")
        logs.append(first_delivery(read_table(spark, data_dir, table)).selectExpr(
            f"'{source}' AS source", "log_id", f"string({entity}) AS entity", f"{state} AS state", f"{money} AS money", "ts_ms", "arrived_at"
        ))
    events = logs[0].unionByName(logs[1]).unionByName(logs[2])
    is_money = F.col("source") == "money"
    finite = F.abs("money") < float("inf")  # NaN is greater than any number
    reason = (
        F.when(F.col("entity").isNull(), "null_key")
        .when(~is_money & F.col("state").isNull(), "null_state")
        .when(is_money & ~F.coalesce(finite, F.lit(False)), "bad_money")
    )
    return events.withColumns({"reason": reason, "day": utc_day_of_ms(F.col("ts_ms"))})


def add_new(spark: SparkSession, events: DataFrame, folder: str) -> None:
    """Append the events that the table at ``folder``, partitioned by day, does not have yet.

    An event keeps its day, so only days that ``events`` has are looked up.
    """
    known = read_output(spark, folder, EVENTS).select("day", "source", "log_id")
    new = events.join(known, ["day", "source", "log_id"], "left_anti")
    if not new.isEmpty():
        # Days are spread over tasks by id, so a busy day is no single file or task.
        new.write.mode("append").partitionBy("day").parquet(folder)


def event_history_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Land the login, order and spend logs in ``<table_dir>/history`` and bad rows in ``<table_dir>/quarantine``.

    Both tables are partitioned by day. The history has cleaned states; the quarantine keeps the original fields
    with the reason. Running the job again on the same input changes neither table. Returns both in the clean form.
    """
    root = table_dir or new_run_dir(spark, "event_history")
    events = logged_events(spark, data_dir)
    clean = {"state": clean_state(F.col("state"))}
    add_new(spark, events.where(F.col("reason").isNull()).withColumns(clean), f"{root}/history")
    add_new(spark, events.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    money = F.when(F.abs("money") < float("inf"), F.col("money"))
    bad = read_output(spark, f"{root}/quarantine", EVENTS).withColumns({**clean, "money": money})
    landed = read_output(spark, f"{root}/history", EVENTS).unionByName(bad)
    return landed.select("source", "log_id", "entity", "state", "money", "ts_ms", "arrived_at", "day", "reason")


EVENT_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT 'login' AS source, log_id, user_id::VARCHAR AS entity, state, NULL::DOUBLE AS money, ts_ms, arrived_at FROM login_log
  UNION ALL SELECT DISTINCT 'pay', log_id, order_id::VARCHAR, state, NULL, ts_ms, arrived_at FROM pay_log
  UNION ALL SELECT DISTINCT 'money', log_id, uid, NULL, money, ts_ms, arrived_at FROM money_log)
SELECT source, log_id, entity, translate(trim(state, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS state,
       CASE WHEN isfinite(money) THEN money END AS money, ts_ms, arrived_at, date '1970-01-01' + floor(ts_ms / 86400000)::INT AS day,
       CASE WHEN entity IS NULL THEN 'null_key' WHEN source <> 'money' AND state IS NULL THEN 'null_state'
            WHEN source = 'money' AND NOT coalesce(isfinite(money), false) THEN 'bad_money' END AS reason FROM e
"""
