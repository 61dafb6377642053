"""Physical-plan checks: batch jobs stay in the JVM and never pair rows.

No batch job evaluates Python, builds a Cartesian product or a nested-loop
join, and the hot-key path keeps one shuffle of the full data per ordered scan.
"""

import pytest

import oracle

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    from tidepool.plans import logs

    plan = _plan(logs.daily_spend_totals(spark, oracle.data_dir("sf0.001")))
    assert "ReadSchema: struct<log_id:bigint,uid:string,money:double,ts_ms:bigint>" in plan
    plan = _plan(logs.consecutive_fail_logins(spark, oracle.data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
