"""Streaming jobs give the batch answer whatever the micro-batch boundaries,
and a job stopped midway and restarted from its checkpoint neither loses nor
repeats anything."""

import os
import time

import pyarrow.parquet as pq
import pytest

import oracle
from tidepool.plans import actions, alerts, streams, students, words
from tidepool.streaming.event_time import EventTimeJob

SOURCE = "sf0.001"

SCHEMAS = {
    "text_lines": "line_id",
    "login_log": "arrived_at,log_id",
    "pay_log": "arrived_at,log_id",
    "money_log": "arrived_at,log_id",
    "user_actions": "arrived_at,seq",
    "topic_records": "kts,part_no,msg_offset",
    "students": "student_id",
}


def land(src: str, table: str, dest: str, parts: int, first: int, last: int) -> None:
    """Copy chunks ``first`` to ``last - 1`` of ``table`` (in arrival order) into
    ``dest`` as separate files, oldest first."""
    tbl = pq.read_table(os.path.join(src, f"{table}.parquet"))
    tbl = tbl.sort_by([(c, "ascending") for c in SCHEMAS[table].split(",")])
    size = -(-tbl.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    for i in range(first, last):
        path = os.path.join(dest, f"{table}-part-{i:03d}.parquet")
        pq.write_table(tbl.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def _compare(df, con, sql):
    cols = [c for c in df.columns if c in {d[0] for d in con.execute(sql).description}]
    only_spark, only_duck = oracle.diff(oracle.rows_of_spark(df, cols), oracle.rows_of_duck(con, sql, cols))
    assert not only_spark and not only_duck, (only_spark, only_duck)


def _rules(name, src):
    return {"rules_path": os.path.join(src, "action_rules.parquet")} if name == "rule_alert_job" else {}


def _wait_for(running, enough, seconds=90):
    end = time.time() + seconds
    while time.time() < end and running.query.exception() is None:
        if enough(running.read()):
            return
        time.sleep(1)
    raise AssertionError(f"not reached in {seconds} s: {running.query.exception()}")


def test_continuous_run_shows_new_files_and_stops(spark, scratch):
    landed = os.path.join(scratch, "landed")
    os.makedirs(landed)

    def add(name, rows):
        """Made-up messages: offset, second of arrival, value."""
        df = spark.createDataFrame(rows, "msg_offset long, at long, value string").selectExpr(
            "'metrics' AS topic", "0 AS part_no", "msg_offset", "timestamp_seconds(at) AS kts", "string(null) AS msg_key", "value"
        )
        pq.write_table(df.toArrow(), os.path.join(scratch, name))
        os.rename(os.path.join(scratch, name), os.path.join(landed, f"topic_records-{name}.parquet"))

    add("first", [(0, 1, "7,10"), (1, 2, "7,20"), (2, 3, "7,30")])
    running = streams.keyed_average_job(spark, landed, run_dir=f"{scratch}/run", trigger=streams.KEYED_AVERAGE_TRIGGER)
    try:
        _wait_for(running, lambda out: [r.average for r in out.collect()] == [15])
        add("second", [(3, 4, "7,50"), (4, 5, "7,1")])
        _wait_for(running, lambda out: sorted(r.average for r in out.collect()) == [15, 40])
    finally:
        running.query.stop()
    assert not running.query.isActive


def test_changed_rules_hold_from_the_next_batch(spark, scratch):
    """Actions and rules made up for the test."""
    landed, run, rules = f"{scratch}/landed", f"{scratch}/run", f"{scratch}/rules"
    os.makedirs(landed)

    def add(i, rows):
        df = spark.createDataFrame([(s, 1, a, s * 1000, s) for s, a in rows], "seq long, user_id long, action string, ts_ms long, at long")
        table = df.selectExpr("seq", "user_id", "action", "ts_ms", "timestamp_seconds(at) AS arrived_at").toArrow()
        pq.write_table(table, f"{landed}/user_actions-{i}.parquet")

    def rule(rows):
        spark.createDataFrame(rows, "rule_id long, first_action string, second_action string, valid_from_ms long").write.mode("overwrite").parquet(rules)

    rule([(1, "login", "pay", 0)])
    add(0, [(1, "login"), (2, "pay"), (3, "view"), (4, "car")])
    streams.rule_alert_job(spark, landed, run_dir=run, rules_path=rules, hold_ms=0)
    rule([(1, "login", "pay", 0), (2, "view", "logout", 5000)])
    add(1, [(5, "view"), (6, "logout"), (7, "login"), (8, "pay")])
    out = streams.rule_alert_job(spark, landed, run_dir=run, rules_path=rules, hold_ms=0)
    assert sorted((r.rule_id, r.first_seq, r.second_seq) for r in out.collect()) == [(1, 1, 2), (2, 5, 6)]


LOGIN = "log_id long, user_id long, state string, ts_ms long, arrived_at timestamp"


def _logins(spark, path, rows):
    """Made-up logins of user 1: id, state, event and arrival time in ms."""
    df = spark.createDataFrame(rows, "log_id long, state string, ts_ms long, at long")
    table = df.selectExpr("log_id", "1L AS user_id", "state", "ts_ms", "timestamp_millis(at) AS arrived_at").toArrow()
    pq.write_table(table, path)


def test_rows_behind_go_to_a_side_output(spark, scratch):
    """A file that lands 1 ms out of order neither stops the job nor changes its other results."""
    from tidepool.streaming.runner import read_output

    first = [(1, "fail", 1000, 1000), (2, "fail", 2000, 2000), (3, "success", 9000, 9000)]
    last = [(5, "fail", 20_000, 20_000), (6, "fail", 21_000, 21_000), (7, "success", 30_000, 30_000)]
    results = {}
    for case, behind in (("plain", []), ("behind", [(4, "fail", 8999, 8999)])):
        landed, run = f"{scratch}/{case}", f"{scratch}/{case}-run"
        os.makedirs(landed)
        for i, rows in enumerate([first, behind, last, []]):
            if rows:
                _logins(spark, f"{landed}/login_log-{i}.parquet", rows)
            out = alerts.login_fail_alert_job(spark, landed, run_dir=run, hold_ms=0)
        results[case] = sorted(map(tuple, out.collect()))
        side = read_output(spark, f"{run}/behind", f"{LOGIN}, behind_ms double, reason string").collect()
        assert [(r.log_id, r.behind_ms, r.reason) for r in side] == [(4, 1.0, "arrived_behind") for _ in behind]
    assert results["plain"] == results["behind"] == [(1, 1, 2, 1000, 2000), (1, 5, 6, 20_000, 21_000)]


def test_streams_leave_tables_with_longer_names_alone(spark, scratch):
    os.makedirs(f"{scratch}/landed")
    for name, log_id in (("login_log", 1), ("login_log-2", 2), ("login_log_old", 3)):
        _logins(spark, f"{scratch}/landed/{name}.parquet", [(log_id, "fail", 1, 1)])
    out = streams.custom_row_sink(spark, f"{scratch}/landed", run_dir=f"{scratch}/run")
    assert sorted(r.log_id for r in out.collect()) == [1, 2]


def test_windows_judge_lateness_one_by_one(spark, scratch):
    """Made-up actions: the second one misses the window from 0 to 5 s, joins those from 2 and 4 s; the last misses all."""
    rows = [(1, "a", 8000), (2, "b", 4999), (3, None, 13_000), (4, "c", 5999)]
    os.makedirs(f"{scratch}/landed")
    df = spark.createDataFrame(rows, "seq long, action string, ts_ms long")
    pq.write_table(df.selectExpr("seq", "1L AS user_id", "action", "ts_ms", "timestamp_millis(seq) AS arrived_at").toArrow(),
                   f"{scratch}/landed/user_actions.parquet")
    out = {r.window_start_ms: r.actions for r in alerts.action_sliding_window_job(spark, f"{scratch}/landed", run_dir=f"{scratch}/run").collect()}
    assert out == {2000: ["b"], 4000: ["a", "b"], 6000: ["a"], 8000: ["a"], 10_000: [None], 12_000: [None]}
    assert [r.seq for r in spark.read.parquet(f"{scratch}/run/late").collect()] == [4]


def test_order_table_after_each_batch(spark, scratch):
    """Made-up events, with a copy and an old event that come in later files."""
    landed, run = f"{scratch}/landed", f"{scratch}/run"
    os.makedirs(landed)
    batches = [[(1, 7, "create", 10), (2, 7, " Pay", 20)], [(2, 7, " Pay", 20), (3, 7, "cancel", 15)], [(4, 7, "refund", 20), (5, None, "pay", 99)]]
    expected = [(7, " Pay", 20, 2, 10, 2), (7, " Pay", 20, 2, 10, 3), (7, "refund", 20, 4, 10, 4)]
    for i, (rows, now) in enumerate(zip(batches, expected)):
        df = spark.createDataFrame(rows, "log_id long, order_id long, state string, ts_ms long")
        pq.write_table(df.selectExpr("*", "timestamp_millis(ts_ms) AS arrived_at").toArrow(), f"{landed}/pay_log-{i}.parquet")
        assert [tuple(r) for r in streams.order_status_table_job(spark, landed, run_dir=run).collect()] == [now]


def test_messages_that_are_no_actions_are_rejected(spark, scratch):
    from tidepool.sinks.topics import write_topic

    good = '{"message": "é \\"x\\" ", "user": 9007199254740993, "timestamp": 1, "more": [1]}'
    messages = [("1", good), ("2", "{}"), ("3", None), ("4", "{"), ("5", "[1]"), ("6", '{"timestamp": "1"}'), ("7", '{"user": 1.5}'),
                ("8", '{"message": 5}'), ("x", "{}"), ("9", '{"user": 92233720368547758070}'), ("10", '{"message": ""}')]
    write_topic(spark.createDataFrame(messages, "key string, value string"), "actions", folder=f"{scratch}/topic")
    rows = {r.seq: (r.user_id, r.action) for r in streams.read_action_topic(spark, f"{scratch}/topic", f"{scratch}/rejects").collect()}
    assert rows == {1: (9007199254740993, 'é "x" '), 2: (None, None), 10: (None, "")}
    reasons = {r.msg_key: r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert reasons == {"3": "null_value", "4": "not_json", "5": "not_object", "x": "bad_key"} | dict.fromkeys("6789", "bad_field")


def test_topic_round_trip_keeps_nulls_and_quotes(spark):
    src = oracle.data_dir("sf0.01")
    _compare(streams.student_topic_roundtrip_job(spark, src), oracle.duck(src), students.STUDENT_PAIRS_SQL)


def test_row_sink_hands_over_every_row(spark):
    src = oracle.data_dir(SOURCE)
    _compare(streams.custom_row_sink(spark, src), oracle.duck(src), streams.CUSTOM_ROW_SINK_SQL)


def test_ingest_stamps(spark):
    src = oracle.data_dir(SOURCE)
    before = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime(time.time() - 1))
    out = streams.ingest_stamp_job(spark, src)
    after = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime(time.time() + 1))
    rows = out.collect()
    assert all(before <= r.ingest_time[:19] <= after for r in rows)
    assert {r.digit for r in rows} == {"0", "1", "2", "3", "4"}
    _compare(out.select("line_id", "value"), oracle.duck(src), streams.INGEST_STAMP_SQL)


def test_alert_job_on_empty_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "landed"))
    out = alerts.login_fail_alert_job(spark, os.path.join(scratch, "landed"), run_dir=os.path.join(scratch, "run"))
    assert out.count() == 0


FOLDER_JOBS = {
    "stream_sql_job": (streams.stream_sql_job, "students"),
    "word_count_stream_job": (streams.word_count_stream_job, "text_lines"),
    "custom_row_sink": (streams.custom_row_sink, "login_log"),
    "login_fail_alert_job": (alerts.login_fail_alert_job, "login_log"),
}


@pytest.mark.parametrize("name", FOLDER_JOBS)
def test_stream_jobs_read_folders_of_part_files(spark, scratch, name):
    job, table = FOLDER_JOBS[name]
    src = oracle.data_dir(SOURCE)
    whole = spark.read.parquet(f"{src}/{table}.parquet")
    whole.repartition(4).write.parquet(f"{scratch}/landed/{table}.parquet")
    run = f"file:{scratch}/run"
    expected = {tuple(r) for r in job(spark, src, run_dir=f"{run}-one").collect()}
    assert expected and {tuple(r) for r in job(spark, f"{scratch}/landed", run_dir=f"{run}-parts").collect()} == expected


def test_lost_state_is_an_error(spark, scratch):
    from tidepool.streaming.arrival import pair_mean_pattern
    from tidepool.streaming.event_time import EventTimeJob

    job = EventTimeJob(f"{scratch}/run", pair_mean_pattern(), ["kts", "part_no", "msg_offset"], None, None)
    assert job._state(spark, -1).isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        job._state(spark, 3)


def test_line_sessions_cover_every_line(spark):
    src = oracle.data_dir(SOURCE)
    out = streams.line_session_window_job(spark, src).collect()
    counts = dict(oracle.duck(src).execute("SELECT value, count(*) FROM text_lines GROUP BY value").fetchall())
    # One micro-batch stamps every line with the same processing time: one session per text.
    assert len(out) == len(counts)
    for r in out:
        assert r.n == counts[r.value]
        assert r.lines == r.value * r.n
        assert r.session_end_ms - r.session_start_ms == 10_000


def test_update_log_compaction_keeps_latest_values(spark, scratch):
    from tidepool.streaming.runner import UpdateLog

    log = UpdateLog(os.path.join(scratch, "log"), "k string, v bigint", ["k"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3)]]
    for i, rows in enumerate(batches):
        log.write(spark.createDataFrame(rows, "k string, v bigint"), i)
    assert {(r.k, r.v) for r in log.read(spark).collect()} == {("a", 3), ("b", 5), ("c", 1)}
    assert sorted(os.listdir(os.path.join(scratch, "log", "snapshots"))) == ["upto=1", "upto=3"]
    # A retried batch rewrites its folder and the snapshot it belongs to.
    log.write(spark.createDataFrame([("b", 6)], "k string, v bigint"), 3)
    assert {(r.k, r.v) for r in log.read(spark).collect()} == {("a", 3), ("b", 6), ("c", 1)}


def test_late_logins_correct_the_alerts(spark, scratch):
    src, landed, run = oracle.data_dir(SOURCE), f"{scratch}/landed", f"{scratch}/run"
    land(src, "login_log", landed, 4, 0, 2)
    alerts.login_alert_correction_job(spark, landed, run, max_files_per_trigger=1)
    land(src, "login_log", landed, 4, 2, 4)
    for _ in range(2):  # nothing new the second time
        corrections = alerts.login_alert_correction_job(spark, landed, run, max_files_per_trigger=1)
        assert not corrections.where("is_add").isEmpty()
        _compare(corrections, oracle.duck(src), alerts.LOGIN_ALERT_CORRECTION_SQL)


def test_rows_held_to_the_end_are_read_once(spark, scratch, monkeypatch):
    """Without a bound on the order of files, only the end of the input looks at the rows that were held."""
    reads, held = [], EventTimeJob._held
    monkeypatch.setattr(EventTimeJob, "_held", lambda self, spark, first, last: reads.append((first, last)) or held(self, spark, first, last))
    os.makedirs(f"{scratch}/landed")
    _logins(spark, f"{scratch}/landed/login_log-0.parquet", [(1, "fail", 1000, 1000), (2, "fail", 2000, 2000)])
    out = alerts.login_fail_alert_job(spark, f"{scratch}/landed", run_dir=f"{scratch}/run")
    assert [(r.first_log_id, r.second_log_id) for r in out.collect()] == [(1, 2)]
    assert reads == [(0, 0)]


def test_a_bound_set_later_counts_the_rows_already_held(spark, scratch):
    """The newest arrival is in the first file, which was held before there was a bound."""
    landed, run = f"{scratch}/landed", f"{scratch}/run"
    os.makedirs(landed)
    _logins(spark, f"{landed}/login_log-0.parquet", [(1, "fail", 1000, 1000), (3, "success", 9000, 9000)])
    alerts.login_fail_alert_job(spark, landed, run_dir=run, end_of_input=False)
    _logins(spark, f"{landed}/login_log-1.parquet", [(2, "fail", 2000, 2000)])
    alerts.login_fail_alert_job(spark, landed, run_dir=run, end_of_input=False, hold_ms=0)
    progress = spark.read.parquet(f"{run}/meta/batch_id=1").first()
    assert (progress.newest, progress.cut) == (9_000_000, 9_000_000)
    out = alerts.login_fail_alert_job(spark, landed, run_dir=run, hold_ms=0)
    assert [(r.first_log_id, r.second_log_id) for r in out.collect()] == [(1, 2)]
