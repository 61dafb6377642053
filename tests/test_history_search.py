"""The event history is landed once however often the job runs, and the search index is looked up by word."""

import math
import os

import oracle
from tidepool.plans import history, search


def files_below(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files}


def test_second_run_changes_neither_table(spark, scratch):
    src = oracle.data_dir("odd")
    first = history.event_history_job(spark, src, f"{scratch}/tables")
    rows, files = sorted(map(str, first.collect())), files_below(f"{scratch}/tables")
    again = history.event_history_job(spark, src, f"{scratch}/tables")
    assert sorted(map(str, again.collect())) == rows
    assert files_below(f"{scratch}/tables") == files
    assert any(d.startswith("day=") for d in os.listdir(f"{scratch}/tables/history"))


def test_quarantine_keeps_original_fields(spark, scratch):
    """Made-up logs with one bad row each."""
    logs = {
        "login_log": "SELECT 1L AS log_id, 5L AS user_id, string(null) AS state",
        "pay_log": "SELECT 1L AS log_id, bigint(null) AS order_id, ' PAY ' AS state",
        "money_log": "SELECT 1L AS log_id, 'u' AS uid, double('-inf') AS money",
    }
    for name, row in logs.items():
        spark.sql(row + ", 86400000L AS ts_ms, timestamp_seconds(9) AS arrived_at").write.parquet(f"{scratch}/in/{name}.parquet")
    out = {r.source: (r.state, r.money, r.reason) for r in history.event_history_job(spark, f"{scratch}/in", f"{scratch}/t").collect()}
    assert out == {"login": (None, None, "null_state"), "pay": ("pay", None, "null_key"), "money": (None, None, "bad_money")}
    kept = {r.source: (r.state, r.money) for r in spark.read.parquet(f"{scratch}/t/quarantine").collect()}
    assert kept == {"login": (None, None), "pay": (" PAY ", None), "money": (None, -math.inf)}


def test_files_are_found_by_word(spark, scratch):
    """Made-up lines of three files."""
    lines = [("a", "red fox  red "), ("b", "red"), ("c", "")]
    table = spark.createDataFrame([(i, p, i, v) for i, (p, v) in enumerate(lines)], "line_id long, path string, line_no int, value string")
    table.write.parquet(f"{scratch}/text_lines.parquet")
    search.text_search_index_job(spark, scratch, f"{scratch}/index")
    found = {r.path: r.score for r in search.look_up(spark, f"{scratch}/index", ["red", "fox"]).collect()}
    assert found.keys() == {"a", "b"}
    assert math.isclose(found["a"], 2 * math.log(1.5) + math.log(3)) and math.isclose(found["b"], math.log(1.5))
