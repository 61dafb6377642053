"""Streaming jobs bound to the landed tables.

Each function starts its stream over the table's folder with a checkpoint
under ``run_dir``, processes everything available (or keeps running on
``trigger``), and returns its output table read back (or, with a trigger, a
``RunningJob``: the query and a function that reads the output so far).  Run again with the same
``run_dir`` after a stop, a job resumes from its checkpoint without counting
anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import decode_csv, encode_csv, strict_long
from tidepool.operators.dedup import first_delivery
from tidepool.operators.messages import parse_json_actions, parse_metrics
from tidepool.operators.tables import as_changelog
from tidepool.operators.windows import sessions
from tidepool.session import new_run_dir
from tidepool.sinks.lists import list_layout
from tidepool.sinks.rows import hand_rows, json_line
from tidepool.sinks.topics import csv_messages, read_topic_folder, topic_batch_writer, write_topic
from tidepool.sources.tables import read_table, stream_table, table_path
from tidepool.sources.topics import topic_records_of
from tidepool.streaming.arrival import groups_of_two_pattern, moving_average_pattern, pair_mean_pattern, rule_pattern
from tidepool.streaming.event_time import EventTimeJob
from tidepool.streaming.runner import RunningJob, UpdateLog, read_output, run_job
from tidepool.streaming.words import line_word_totals, topic_word_hourly, topic_word_totals

STUDENT_FIELDS = [("name", "string"), ("age", "int")]
# Continuous runs of the keyed-average job checkpoint on this trigger.
KEYED_AVERAGE_TRIGGER = "2 seconds"
ORDER_STATUS = "order_id bigint, status string, status_ts_ms bigint, status_log_id bigint, first_ts_ms bigint, events bigint"


def _dir(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, job)


# ---------------------------------------------------------------- words

def word_count_stream_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          trigger: str | None = None) -> DataFrame | RunningJob:
    """Word totals over text files landing in ``data_dir``, updated per batch."""
    run = _dir(spark, "word_count_stream_job", run_dir)
    totals = line_word_totals(stream_table(spark, data_dir, "text_lines"))
    log = UpdateLog(f"{run}/totals", "word string, count bigint", ["word"])
    return run_job(totals.writeStream.outputMode("update").foreachBatch(log.write), f"{run}/checkpoint", trigger,
                   lambda: log.read(spark))


def topic_word_count_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         trigger: str | None = None) -> DataFrame | RunningJob:
    """Word totals over the words topic, read from its earliest offset."""
    run = _dir(spark, "topic_word_count_job", run_dir)
    totals = topic_word_totals(stream_table(spark, data_dir, "topic_records"))
    log = UpdateLog(f"{run}/totals", "word string, count bigint", ["word"])
    return run_job(totals.writeStream.outputMode("update").foreachBatch(log.write), f"{run}/checkpoint", trigger,
                   lambda: log.read(spark))


def word_count_windowed_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                               trigger: str | None = None) -> DataFrame | RunningJob:
    """Word counts of the words topic per hour of message append time."""
    run = _dir(spark, "word_count_windowed_stream", run_dir)
    hourly = topic_word_hourly(stream_table(spark, data_dir, "topic_records"))
    log = UpdateLog(f"{run}/counts", "window_start timestamp, window_end timestamp, word string, count bigint",
                    ["window_start", "word"])
    return run_job(hourly.writeStream.outputMode("update").foreachBatch(log.write), f"{run}/checkpoint", trigger,
                   lambda: log.read(spark).select("window_start", "window_end", "word", "count"))


def word_list_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout of the ``m_word`` list once every line is pushed onto its head in line order."""
    return list_layout(read_table(spark, data_dir, "text_lines"), "m_word", "line_id")


# ---------------------------------------------------------------- lines

def ingest_stamps(lines: DataFrame) -> DataFrame:
    """Stamp lines with the processing wall clock (UTC text) and a digit 0-4."""
    zone = lines.sparkSession.conf.get("spark.sql.session.timeZone")
    now_utc = F.to_utc_timestamp(F.current_timestamp(), zone)
    return lines.select(
        "line_id", "value",
        F.date_format(now_utc, "yyyy-MM-dd HH:mm:ss.SSS").alias("ingest_time"),
        F.floor(F.rand() * 5).cast("int").cast("string").alias("digit"),
    )


def ingest_stamp_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                     trigger: str | None = None) -> DataFrame | RunningJob:
    """Every incoming line stamped with its ingestion time and a random digit."""
    run = _dir(spark, "ingest_stamp_job", run_dir)
    stamped = ingest_stamps(stream_table(spark, data_dir, "text_lines"))
    return run_job(stamped.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint", trigger,
                   lambda: read_output(spark, f"{run}/out", "line_id bigint, value string, ingest_time string, digit string"))


def line_session_window_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            trigger: str | None = None) -> DataFrame | RunningJob:
    """Lines keyed by their text in processing-time sessions closed by 10 s idle.

    The stream lands each line with its processing time; sessions are then
    cut per text where more than 10 s pass without that line.  All lines of a
    session share its text, so the concatenation is the text repeated n times
    and no session's lines are ever collected in one place.
    """
    run = _dir(spark, "line_session_window_job", run_dir)
    stamped = stream_table(spark, data_dir, "text_lines").select(
        "line_id", "value", F.unix_millis(F.current_timestamp()).alias("proc_ms")
    )
    return run_job(stamped.writeStream.format("parquet").option("path", f"{run}/stamped"), f"{run}/checkpoint", trigger,
                   lambda: line_sessions(read_output(spark, f"{run}/stamped", "line_id bigint, value string, proc_ms bigint")))


def line_sessions(landed: DataFrame) -> DataFrame:
    """Sessions of lines with the same ``value``, cut where more than 10 s pass between their ``proc_ms``."""
    # A common line has few processing times, however often it occurs.
    moments = landed.groupBy("value", "proc_ms").agg(F.count("*").alias("n_lines"))
    cut = sessions(moments, ["value"], ["proc_ms"], "proc_ms", 10_000, [F.sum("n_lines").alias("n_lines")])
    return cut.drop("n").withColumnRenamed("n_lines", "n").select(
        "value", "session_start_ms", "session_end_ms", "n",
        F.repeat(F.col("value"), F.col("n").cast("int")).alias("lines"),
    )


# ---------------------------------------------------------------- students

def stream_sql_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                   trigger: str | None = None, view: str = "student_stream") -> DataFrame:
    """SQL over the student stream: even ages, as an insert-only changelog."""
    run = _dir(spark, "stream_sql_job", run_dir)
    stream_table(spark, data_dir, "students").select("name", "age").createOrReplaceTempView(view)
    evens = as_changelog(spark.sql(f"SELECT name, age FROM {view} WHERE mod(age, 2) = 0"))
    return run_job(evens.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint", trigger,
                   lambda: read_output(spark, f"{run}/out", "is_add boolean, name string, age int"))


def read_student_csv_table(spark: SparkSession, folder: str) -> DataFrame:
    """The student CSV file table read through its declared (name, age) schema."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(decode_csv(F.col("value"), STUDENT_FIELDS).alias("r")).select("r.*")


def student_csv_table_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          trigger: str | None = None) -> DataFrame | RunningJob:
    """Students continuously inserted into a CSV file table, then read back.

    Values are written as CSV records (every non-null value quoted, null as
    an empty field) so the read-back keeps null distinct from the empty string.
    """
    run = _dir(spark, "student_csv_table_job", run_dir)
    records = stream_table(spark, data_dir, "students").select(encode_csv(F.col("name"), F.col("age")).alias("value"))
    writer = records.writeStream.format("text").option("lineSep", "\n").option("path", f"{run}/table")
    return run_job(writer, f"{run}/checkpoint", trigger,
                   lambda: read_student_csv_table(spark, f"{run}/table"))


def student_topic_roundtrip_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                                bootstrap: str | None = None) -> DataFrame:
    """Students written to a topic as CSV values, then read back typed.

    Without a Kafka ``bootstrap`` the topic lives in a folder under ``run_dir``.
    """
    run = _dir(spark, "student_topic_roundtrip_job", run_dir)
    students = read_table(spark, data_dir, "students").select("name", "age")
    write_topic(csv_messages(students), "students", bootstrap=bootstrap, folder=f"{run}/topic")
    records = read_topic_folder(spark, f"{run}/topic", "students")
    return records.select(decode_csv(F.col("value"), STUDENT_FIELDS).alias("r")).select("r.*")


# ---------------------------------------------------------------- logs

def custom_row_sink(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                    trigger: str | None = None) -> DataFrame | RunningJob:
    """Every login event handed to user code (here: one that makes a JSON line of it)."""
    run = _dir(spark, "custom_row_sink", run_dir)
    logins = stream_table(spark, data_dir, "login_log").select("log_id", "user_id", "state", "ts_ms")
    return run_job(logins.writeStream.foreachBatch(hand_rows(json_line, f"{run}/external")), f"{run}/checkpoint", trigger,
                   lambda: read_output(spark, f"{run}/external", "log_id bigint, user_id bigint, state string, ts_ms bigint", "json")
                   .select("log_id", "user_id", "state", "ts_ms"))


# ---------------------------------------------------------------- metrics

def _metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_records_of(stream_table(spark, data_dir, "topic_records"), "metrics").select(
        "part_no", "msg_offset", "kts", "value"
    )


def _quarantine_rejects(run: str):
    """Parse a micro-batch of metric messages, append its rejects (with their
    reason) to ``<run>/quarantine`` and return the valid rows."""

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_metrics(batch)
        parsed.where(F.col("reason").isNotNull()).select("part_no", "msg_offset", "value", "reason").write.mode(
            "overwrite"
        ).parquet(f"{run}/quarantine/batch_id={batch_id}")
        return parsed.where(F.col("reason").isNull()).select("metric_key", "metric_value", "kts", "part_no", "msg_offset")

    return prepare


def keyed_average_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      trigger: str | None = None, hold_ms: int | None = None) -> DataFrame | RunningJob:
    """Integer mean of every two consecutive values per metric key, on a stream.

    For a continuous run pass ``trigger=KEYED_AVERAGE_TRIGGER`` (checkpoint
    every 2 seconds); a key's pending value survives a stop and restart.
    """
    run = _dir(spark, "keyed_average_job", run_dir)
    job = EventTimeJob(run, pair_mean_pattern(), ["kts", "part_no", "msg_offset"], None, None,
                       prepare=_quarantine_rejects(run), hold_ms=hold_ms)
    return job.run(_metric_records(spark, data_dir), trigger)


def buffered_sink_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      trigger: str | None = None, hold_ms: int | None = None) -> DataFrame | RunningJob:
    """Metric records released to the sink only in complete groups of two per partition.

    An incomplete group stays buffered in the job's state, across restarts.
    """
    run = _dir(spark, "buffered_sink_job", run_dir)
    job = EventTimeJob(run, groups_of_two_pattern(), ["kts", "part_no", "msg_offset"], None, None,
                       prepare=_quarantine_rejects(run), hold_ms=hold_ms)
    return job.run(_metric_records(spark, data_dir), trigger)


def metric_moving_average_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                              trigger: str | None = None, hold_ms: int | None = None) -> DataFrame | RunningJob:
    """For every valid metric message, the average of its key's last three values.

    Pass ``trigger="2 seconds"`` to run until the caller stops it; ``read`` of the ``RunningJob`` then gives the
    rows so far. Messages that fail to parse go to ``<run>/quarantine``.
    """
    run = _dir(spark, "metric_moving_average_job", run_dir)
    job = EventTimeJob(run, moving_average_pattern(3), ["kts", "part_no", "msg_offset"], None, None,
                       prepare=_quarantine_rejects(run), hold_ms=hold_ms)
    return job.run(_metric_records(spark, data_dir), trigger)


# ---------------------------------------------------------------- orders

def order_status_table_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           trigger: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame | RunningJob:
    """One row per order with its latest status, updated after each micro-batch.

    The latest event is the one with the greatest event time (then ``log_id``), so a late one raises ``events`` but
    never replaces a newer status. Redelivered events are known by their id across batches and restarts.
    """
    run = _dir(spark, "order_status_table_job", run_dir)
    events = stream_table(spark, data_dir, "pay_log", max_files_per_trigger).select("log_id", "order_id", "state", "ts_ms")
    counted = first_delivery(events.where("order_id IS NOT NULL AND state IS NOT NULL"))
    log = UpdateLog(f"{run}/orders", ORDER_STATUS, ["order_id"])
    orders = counted.groupBy("order_id").agg(
        F.max(F.struct("ts_ms", "log_id", "state")).alias("last"), F.min("ts_ms").alias("first_ts_ms"), F.count("*").alias("events")
    )
    rows = orders.select(
        "order_id", F.col("last.state").alias("status"), F.col("last.ts_ms").alias("status_ts_ms"),
        F.col("last.log_id").alias("status_log_id"), "first_ts_ms", "events",
    )
    return run_job(rows.writeStream.outputMode("update").foreachBatch(log.write), f"{run}/checkpoint", trigger,
                   lambda: log.read(spark))


ORDER_STATUS_TABLE_SQL = """
SELECT order_id, arg_max(state, (ts_ms, log_id)) AS status, max(ts_ms) AS status_ts_ms,
       max((ts_ms, log_id))[2] AS status_log_id, min(ts_ms) AS first_ts_ms, count(*)::BIGINT AS events
FROM (SELECT DISTINCT * FROM pay_log) WHERE order_id IS NOT NULL AND state IS NOT NULL GROUP BY order_id
"""


# ---------------------------------------------------------------- actions

def action_json_topic_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          trigger: str | None = None) -> DataFrame | RunningJob:
    """User actions published to a topic as JSON, and the topic read back from its earliest offset as typed rows.

    Messages that are no such object are written to ``<run>/rejects`` with a reason.
    """
    run = _dir(spark, "action_json_topic_job", run_dir)
    actions = stream_table(spark, data_dir, "user_actions")
    fields = actions.select(F.col("ts_ms").alias("timestamp"), F.col("user_id").alias("user"), F.col("action").alias("message"), "seq")
    messages = fields.select(
        F.col("seq").cast("string").alias("key"),
        F.to_json(F.struct("timestamp", "user", "message"), {"ignoreNullFields": "false"}).alias("value"),
    )
    return run_job(messages.writeStream.foreachBatch(topic_batch_writer("actions", f"{run}/topic")), f"{run}/checkpoint", trigger,
                   lambda: read_action_topic(spark, f"{run}/topic", f"{run}/rejects"))


def read_action_topic(spark: SparkSession, folder: str, rejects: str) -> DataFrame:
    """The action topic from its earliest offset; what does not fit the schema is added to ``rejects``."""
    parsed = parse_json_actions(read_topic_folder(spark, folder, "actions")).withColumn("seq", strict_long(F.col("msg_key")))
    reason = F.coalesce("reason", F.when(F.col("seq").isNull(), "bad_key"))
    parsed = parsed.withColumn("reason", reason)
    bad = parsed.where(F.col("reason").isNotNull()).select("part_no", "msg_offset", "msg_key", "value", "reason")
    known = read_output(spark, rejects, "part_no int, msg_offset bigint")
    bad.join(known, ["part_no", "msg_offset"], "left_anti").write.mode("append").parquet(rejects)
    return parsed.where(F.col("reason").isNull()).select("seq", "rowtime", "user_id", "action", "value")


ACTION_JSON_TOPIC_SQL = "SELECT seq, epoch_ms(ts_ms) AS rowtime, user_id, action FROM user_actions"


# ---------------------------------------------------------------- rules

def rule_alert_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                   trigger: str | None = None, rules_path: str | None = None,
                   hold_ms: int | None = None) -> DataFrame | RunningJob:
    """User actions against a rule table that may change while the job runs.

    Each user's last action is kept as state; every micro-batch re-reads the
    rule table, so a new rule applies from the next batch without a restart.
    """
    run = _dir(spark, "rule_alert_job", run_dir)
    rules_path = rules_path or table_path(data_dir, "action_rules")
    actions = stream_table(spark, data_dir, "user_actions").select("user_id", "seq", "action", "ts_ms", "arrived_at")
    job = EventTimeJob(run, rule_pattern(rules_path), ["arrived_at", "seq"], None, None, hold_ms=hold_ms)
    return job.run(actions, trigger)


WORD_COUNT_WINDOWED_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', kts))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', kts))) + INTERVAL 1 HOUR AS window_end,
       word, count(*)::BIGINT AS count
FROM (SELECT kts, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ','), ',') END) AS word
      FROM topic_records WHERE topic = 'words' AND value IS NOT NULL)
GROUP BY 1, 2, 3
"""

WORD_LIST_LAYOUT_SQL = """
SELECT 'm_word' AS list_key, (row_number() OVER (ORDER BY line_id DESC) - 1)::BIGINT AS list_index, line_id, value
FROM text_lines
"""

CUSTOM_ROW_SINK_SQL = "SELECT log_id, user_id, state, ts_ms FROM login_log"

INGEST_STAMP_SQL = "SELECT line_id, value FROM text_lines"
