"""Jobs over the shop's user actions and the alert rule table.

Arrival order is (``arrived_at``, ``seq``); event time is ``ts_ms``.  Actions
are compared exactly as written ('Login' is not 'login'; null is its own
value where grouped and never matches a rule).  Rows without a user are left
out.  User 42 alone holds a large share of the rows, so every per-user order
goes through the ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefn import utc_day_of_ms, window_start_ms
from tidepool.operators.rules import match_rules, neighbour_pairs, rule_candidates
from tidepool.operators.windows import count_window, ordered_values, sessions, sliding
from tidepool.sources.tables import read_table

ARRIVAL = ["arrived_at", "seq"]
HOUR_MS = 3_600_000
SESSION_GAP_MS = 10_000


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions").where(F.col("user_id").isNotNull())


def hourly_user_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's actions counted per action (as written) and epoch-aligned hour."""
    acts = _actions(spark, data_dir)
    return acts.groupBy("user_id", window_start_ms(F.col("ts_ms"), HOUR_MS).alias("window_start_ms"), "action").agg(
        F.count(F.lit(1)).alias("actions")
    )


HOURLY_USER_ACTION_COUNTS_SQL = """
SELECT user_id, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS window_start_ms, action, count(*)::BIGINT AS actions
FROM user_actions WHERE user_id IS NOT NULL GROUP BY ALL
"""


def action_pairs(acts: DataFrame) -> DataFrame:
    """Each action with the user's previous action in arrival order."""
    return neighbour_pairs(acts.select("user_id", "seq", "action", "ts_ms", "arrived_at"), ["user_id"], ARRIVAL, ["seq", "action"])


_PAIRS_SQL = """
WITH p AS (SELECT user_id, seq, action, ts_ms,
                  lag(seq) OVER w AS prev_seq, lag(action) OVER w AS prev_action,
                  row_number() OVER w AS rn
           FROM user_actions WHERE user_id IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY arrived_at, seq)),
pairs AS (SELECT * FROM p WHERE rn > 1)
"""


def single_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for the fixed rule: a login directly followed by a logout."""
    pairs = action_pairs(_actions(spark, data_dir))
    hit = pairs.where((F.col("prev_action") == F.lit("login")) & (F.col("action") == F.lit("logout")))
    return hit.select(
        "user_id",
        F.col("prev_seq").alias("first_seq"),
        F.col("seq").alias("second_seq"),
        F.col("prev_action").alias("first_action"),
        F.col("action").alias("second_action"),
    )


SINGLE_RULE_MATCH_SQL = _PAIRS_SQL + """
SELECT user_id, prev_seq AS first_seq, seq AS second_seq, prev_action AS first_action, action AS second_action
FROM pairs WHERE prev_action = 'login' AND action = 'logout'
"""


def rule_matches(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of neighbouring actions equal to the rule in force at the second one."""
    pairs = action_pairs(actions)
    matched = match_rules(pairs, rules, "prev_action", "action", "ts_ms")
    return matched.select(
        "user_id", "rule_id", F.col("prev_seq").alias("first_seq"), F.col("seq").alias("second_seq"),
        F.col("ts_ms").alias("second_ts_ms"),
    )


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule alerts over the whole action table (the batch form of the rule job).

    Useful to replay the rule table's history over stored actions, for example
    to check a new rule before it goes live.
    """
    return rule_matches(_actions(spark, data_dir), read_table(spark, data_dir, "action_rules"))


_RULES_SQL = """
, r AS (SELECT *, lead(valid_from_ms) OVER (ORDER BY valid_from_ms, rule_id) AS valid_to_ms FROM action_rules),
m AS (SELECT p.user_id, r.rule_id, p.prev_seq AS first_seq, p.seq AS second_seq, p.ts_ms AS second_ts_ms
      FROM pairs p JOIN r ON p.prev_action = r.first_action AND p.action = r.second_action
       AND r.valid_from_ms <= p.ts_ms AND (r.valid_to_ms IS NULL OR p.ts_ms < r.valid_to_ms))
"""

RULE_ALERTS_SQL = _PAIRS_SQL + _RULES_SQL + "SELECT * FROM m"


def rule_matches_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule alerts per UTC day and rule, with the number of users alerted."""
    m = rule_alerts(spark, data_dir)
    return m.groupBy(utc_day_of_ms(F.col("second_ts_ms")).alias("day"), "rule_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("user_id").alias("users")
    )


RULE_MATCHES_DAILY_SQL = _PAIRS_SQL + _RULES_SQL + """
SELECT (DATE '1970-01-01' + CAST(floor(second_ts_ms / 86400000) AS INTEGER)) AS day, rule_id,
       count(*)::BIGINT AS matches, count(DISTINCT user_id)::BIGINT AS users
FROM m GROUP BY 1, 2
"""


def action_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every (previous, current) action pair per UTC day of the second."""
    pairs = action_pairs(_actions(spark, data_dir))
    return pairs.groupBy(
        utc_day_of_ms(F.col("ts_ms")).alias("day"),
        F.col("prev_action").alias("first_action"),
        F.col("action").alias("second_action"),
    ).agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_id").alias("users"))


ACTION_PAIR_COUNTS_SQL = _PAIRS_SQL + """
SELECT (DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER)) AS day,
       prev_action AS first_action, action AS second_action,
       count(*)::BIGINT AS pairs, count(DISTINCT user_id)::BIGINT AS users
FROM pairs GROUP BY 1, 2, 3
"""


def sliding_window_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's actions in 5 s windows sliding every 2 s, in arrival order."""
    acts = _actions(spark, data_dir)
    out = sliding(acts, ["user_id"], "ts_ms", 5_000, 2_000, "action", ARRIVAL)
    return out.select("user_id", "window_start_ms", "window_end_ms", "n", F.col("values").alias("actions"))


SLIDING_WINDOW_ACTIONS_SQL = """
WITH s AS (SELECT user_id, action, arrived_at, seq,
                  unnest(range(ts_ms - (ts_ms % 2000 + 2000) % 2000 - 4000,
                               ts_ms - (ts_ms % 2000 + 2000) % 2000 + 1, 2000)) AS ws, ts_ms
           FROM user_actions WHERE user_id IS NOT NULL)
SELECT user_id, ws AS window_start_ms, ws + 5000 AS window_end_ms, count(*)::BIGINT AS n,
       list(action ORDER BY arrived_at, seq) AS actions
FROM s WHERE ws + 5000 > ts_ms GROUP BY user_id, ws
"""


def session_window_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions split by gaps of more than 10 s, actions in order."""
    acts = _actions(spark, data_dir)
    out = sessions(
        acts, ["user_id"], ["ts_ms", "seq"], "ts_ms", SESSION_GAP_MS,
        aggs=[ordered_values(["ts_ms", "seq"], "action").alias("actions")],
    )
    return out.select(
        "user_id", "session_start_ms", "session_end_ms", "n", "actions",
        F.array_join("actions", "").alias("actions_joined"),
    )


SESSION_WINDOW_ACTIONS_SQL = """
WITH f AS (SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 10000 THEN 1 ELSE 0 END AS nb
           FROM user_actions WHERE user_id IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
s AS (SELECT *, sum(nb) OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sn FROM f)
SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) + 10000 AS session_end_ms, count(*)::BIGINT AS n,
       list(action ORDER BY ts_ms, seq) AS actions,
       coalesce(string_agg(action, '' ORDER BY ts_ms, seq), '') AS actions_joined
FROM s GROUP BY user_id, sn
"""


def count_window_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every action, the user's last three actions in arrival order."""
    acts = _actions(spark, data_dir).select("user_id", "seq", "action", "arrived_at")
    out = count_window(acts, ["user_id"], ARRIVAL, "action", 3, name="actions")
    return out.select("user_id", "seq", "n", "actions")


COUNT_WINDOW_ACTIONS_SQL = """
SELECT user_id, seq, least(row_number() OVER w, 3)::INT AS n,
       list(action) OVER (PARTITION BY user_id ORDER BY arrived_at, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS actions
FROM user_actions WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY arrived_at, seq)
"""


def rule_what_if_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and rule: pairs of neighbouring actions equal to the rule's
    pair (as if it were always in force), those that fell while it was in
    force, and the users behind the candidates; for choosing alert rules."""
    pairs = action_pairs(_actions(spark, data_dir))
    cands = rule_candidates(pairs, read_table(spark, data_dir, "action_rules"), "prev_action", "action", "ts_ms")
    return cands.groupBy(utc_day_of_ms(F.col("ts_ms")).alias("day"), "rule_id").agg(
        F.count(F.lit(1)).alias("candidate_matches"),
        F.count_if("in_force").alias("in_force_matches"),
        F.count_distinct("user_id").alias("users"),
    )


RULE_WHAT_IF_DAILY_SQL = _PAIRS_SQL + """
, r AS (SELECT *, lead(valid_from_ms) OVER (ORDER BY valid_from_ms, rule_id) AS valid_to_ms FROM action_rules)
SELECT (DATE '1970-01-01' + CAST(floor(p.ts_ms / 86400000) AS INTEGER)) AS day, r.rule_id,
       count(*)::BIGINT AS candidate_matches,
       count(*) FILTER (WHERE r.valid_from_ms <= p.ts_ms AND (r.valid_to_ms IS NULL OR p.ts_ms < r.valid_to_ms))::BIGINT
           AS in_force_matches,
       count(DISTINCT p.user_id)::BIGINT AS users
FROM pairs p JOIN r ON p.prev_action = r.first_action AND p.action = r.second_action
GROUP BY 1, 2
"""
