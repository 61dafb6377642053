"""Reports on the users of the shop: who comes back, how far sessions get, how many are online.

Rows without a user are left out. Days are UTC dates of the event time, however late a row arrived.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.timefn import utc_day_of_ms, window_start_ms
from tidepool.operators.sequence import ordered_scan, ordered_scans
from tidepool.operators.windows import ordered_values, sessions
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

SESSION_GAP_MS = 10_000
HOUR_MS = 3_600_000
#: Longest action path that is searched.
MAX_PATH = 5


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions").where(F.col("user_id").isNotNull())


def active_days(actions: DataFrame) -> DataFrame:
    """(user_id, day, ``first_day``, ``next_day``) for every day on which a user is active.

    Equal days of a user are combined before the shuffle, so a user has at most a row a day.
    """
    days = actions.select("user_id", utc_day_of_ms(F.col("ts_ms")).alias("day")).distinct()
    of_user = Window.partitionBy("user_id")
    return days.select(
        "*", F.min("day").over(of_user).alias("first_day"), F.lead("day").over(of_user.orderBy("day")).alias("next_day")
    )


def user_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day's new users, how many are active on each later day."""
    days = active_days(_actions(spark, data_dir))
    back = days.groupBy(F.col("first_day").alias("cohort_day"), F.date_diff("day", "first_day").alias("days_after")).agg(
        F.count("*").alias("users")
    )
    # A row for each pair of days; all of a cohort are active on its first day.
    size = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return back.withColumn("cohort_users", size).withColumn("share", F.col("users") / F.col("cohort_users"))


USER_RETENTION_DAILY_SQL = """
WITH d AS (SELECT DISTINCT user_id, date '1970-01-01' + floor(ts_ms / 86400000)::INT AS day FROM user_actions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY 1),
n AS (SELECT cohort_day, count(*)::BIGINT AS cohort_users FROM f GROUP BY 1)
SELECT cohort_day, day - cohort_day AS days_after, count(*)::BIGINT AS users, cohort_users, count(*) / any_value(cohort_users) AS share
FROM d JOIN f USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_users
"""


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active on each day, within 7 and 30 days up to it, and new users.

    An active day keeps its user in the weekly number for 7 days or until the user's next active day, which
    takes over. So each such day adds one user and takes one away later, and a running sum over days gives exact numbers.
    """
    days = active_days(_actions(spark, data_dir))
    leaves = lambda size: F.least(F.date_add("day", size), "next_day").alias("day")
    row = lambda day, daily, weekly, monthly, new: F.struct(
        day, *(c.cast("long").alias(n) for c, n in ((daily, "daily"), (weekly, "weekly"), (monthly, "monthly"), (new, "new_users")))
    )
    none, one = F.lit(0), F.lit(1)
    changes = days.select(F.inline(F.array(
        row(F.col("day"), one, one, one, (F.col("day") == F.col("first_day")).cast("int")),
        row(leaves(7), none, -one, none, none),
        row(leaves(30), none, none, -one, none),
    )))
    by_day = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("daily", "weekly", "monthly", "new_users")))
    totals = ordered_scan(by_day, [], ["day"], running={"_weekly": ("sum", "weekly"), "_monthly": ("sum", "monthly")})
    return totals.where(F.col("daily") > 0).select(
        "day", "daily", F.col("_weekly").alias("weekly"), F.col("_monthly").alias("monthly"), "new_users"
    )


ACTIVE_USERS_DAILY_SQL = """
WITH d AS (SELECT DISTINCT user_id, date '1970-01-01' + floor(ts_ms / 86400000)::INT AS day FROM user_actions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS day FROM d GROUP BY 1),
x AS (SELECT DISTINCT day FROM d)
SELECT x.day, count(DISTINCT CASE WHEN d.day = x.day THEN user_id END)::BIGINT AS daily,
       count(DISTINCT CASE WHEN d.day > x.day - 7 THEN user_id END)::BIGINT AS weekly, count(DISTINCT user_id)::BIGINT AS monthly,
       (SELECT count(*) FROM f WHERE f.day = x.day)::BIGINT AS new_users
FROM x JOIN d ON d.day BETWEEN x.day - 29 AND x.day GROUP BY x.day
"""


def session_progress(actions: DataFrame) -> DataFrame:
    """(user_id, session_no, ``start_ms``, ``viewed``, ``carted``, ``paid``) of every session.

    Each step counts only after the one before it in the same session. Positions of the last view and cart are
    carried along the user's actions, so a busy user is split over tasks like any other long sequence.
    """
    step = lambda action, after: (F.col("action") == action) & (F.col(after) >= F.col("_start"))

    def begin(rows: DataFrame) -> DataFrame:
        new = F.col("_prev_ms").isNull() | (F.col("ts_ms") - F.col("_prev_ms") > SESSION_GAP_MS)
        view = F.when(F.col("action") == "view", F.col("_pos"))
        return rows.withColumns({"_new": new.cast("int"), "_began": F.when(new, F.col("_pos")), "_view": view})

    def cart(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_cart", F.when(step("car", "_last_view"), F.col("_pos")))

    scanned = ordered_scans(actions.select("user_id", "seq", "ts_ms", "action"), ["user_id"], ["ts_ms", "seq"], [
        (None, {"lags": {"_prev_ms": ("ts_ms", 1)}, "position": "_pos"}),
        (begin, {"running": {"session_no": ("sum", "_new"), "_start": ("max", "_began")}, "prior": {"_last_view": ("max", "_view")}}),
        (cart, {"prior": {"_last_cart": ("max", "_cart")}}),
    ])
    reached = lambda condition: F.coalesce(F.max(condition), F.lit(False))
    return scanned.groupBy("user_id", "session_no").agg(
        F.min("ts_ms").alias("start_ms"),
        reached(F.col("_view").isNotNull()).alias("viewed"),
        reached(F.col("_cart").isNotNull()).alias("carted"),
        reached(step("pay", "_last_cart")).alias("paid"),
    )


def shop_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per day that viewed something, then put something into the cart, then paid."""
    day = utc_day_of_ms(F.col("start_ms")).alias("day")
    return session_progress(_actions(spark, data_dir)).groupBy(day).agg(
        F.count("*").alias("sessions"), *(F.count_if(F.col(c)).alias(c) for c in ("viewed", "carted", "paid"))
    )


SHOP_FUNNEL_DAILY_SQL = """
WITH f AS (SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 10000 THEN 1 ELSE 0 END AS nb
           FROM user_actions WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
s AS (SELECT *, sum(nb) OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sn FROM f),
v AS (SELECT *, min(CASE WHEN action = 'view' THEN (ts_ms, seq) END) OVER (PARTITION BY user_id, sn) AS fv FROM s),
c AS (SELECT *, min(CASE WHEN action = 'car' AND (ts_ms, seq) > fv THEN (ts_ms, seq) END) OVER (PARTITION BY user_id, sn) AS fc FROM v),
p AS (SELECT date '1970-01-01' + floor(min(ts_ms) / 86400000)::INT AS day, max(fv) IS NOT NULL AS viewed, max(fc) IS NOT NULL AS carted,
             coalesce(bool_or(action = 'pay' AND (ts_ms, seq) > fc), false) AS paid FROM c GROUP BY user_id, sn)
SELECT day, count(*)::BIGINT AS sessions, count_if(viewed)::BIGINT AS viewed, count_if(carted)::BIGINT AS carted,
       count_if(paid)::BIGINT AS paid FROM p GROUP BY day
"""


def peak_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour, the most users online at one millisecond and the first such millisecond.

    Sessions of a user never overlap, so the users online are the sessions begun minus those ended.
    """
    actions = _actions(spark, data_dir).select("user_id", "seq", "ts_ms")
    online = sessions(actions, ["user_id"], ["ts_ms", "seq"], "ts_ms", SESSION_GAP_MS).select("session_start_ms", "session_end_ms")
    change = lambda ms, n: F.struct(ms.alias("ms"), F.lit(n).cast("long").alias("n"))
    begin, end = F.col("session_start_ms"), F.col("session_end_ms")
    # The hours that a session runs into change nothing, but their first millisecond counts.
    hours = F.transform(
        F.filter(F.sequence(window_start_ms(begin, HOUR_MS), end, F.lit(HOUR_MS).cast("long")), lambda h: (h > begin) & (h < end)),
        lambda h: change(h, 0),
    )
    changes = online.select(F.inline(F.concat(F.array(change(begin, 1), change(end, -1)), hours)))
    counted = changes.groupBy("ms").agg(F.sum("n").alias("n"))
    users = ordered_scan(counted, [], ["ms"], running={"online": ("sum", "n")})
    peaks = users.groupBy(window_start_ms(F.col("ms"), HOUR_MS).alias("hour_start_ms")).agg(
        F.max(F.struct("online", (-F.col("ms")).alias("before"))).alias("peak")
    )
    return peaks.where(F.col("peak.online") > 0).select(
        "hour_start_ms", F.col("peak.online").alias("peak_users"), (-F.col("peak.before")).alias("peak_ms")
    )


PEAK_USERS_HOURLY_SQL = """
WITH f AS (SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 10000 THEN 1 ELSE 0 END AS nb
           FROM user_actions WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
s AS (SELECT *, sum(nb) OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sn FROM f),
o AS (SELECT min(ts_ms) AS a, max(ts_ms) + 10000 AS b FROM s GROUP BY user_id, sn),
e AS (SELECT a AS ms, 1 AS n FROM o UNION ALL SELECT b, -1 FROM o
      UNION ALL SELECT h, 0 FROM (SELECT DISTINCT unnest(range(a - a % 3600000 + 3600000, b, 3600000)) AS h FROM o)),
t AS (SELECT ms, sum(sum(n)) OVER (ORDER BY ms) AS online FROM e GROUP BY ms)
SELECT ms - ms % 3600000 AS hour_start_ms, max(online)::BIGINT AS peak_users, arg_min(ms, (-online, ms)) AS peak_ms
FROM t GROUP BY 1 HAVING max(online) > 0
"""


def frequent_action_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of 2 to 5 actions that at least one percent of all sessions take, other actions in between or not.

    Sessions are written once and read by the count and by every step of the search. Null actions are left out.
    """
    in_order = F.array_compact(ordered_values(["ts_ms", "seq"], "action"))
    steps = F.transform(in_order, lambda action: F.array(action)).alias("sequence")
    path = new_run_dir(spark, "frequent_action_paths")
    sessions(_actions(spark, data_dir), ["user_id"], ["ts_ms", "seq"], "ts_ms", SESSION_GAP_MS, aggs=[steps]).select("sequence").write.parquet(path)
    taken = spark.read.parquet(path)
    total = taken.count()
    # The search rounds its least number of sessions up; a little less than one percent keeps paths right at the limit.
    found = PrefixSpan(minSupport=0.01 - 1e-12, maxPatternLength=MAX_PATH).findFrequentSequentialPatterns(taken)
    return found.where((F.size("sequence") > 1) & (F.col("freq") * 100 >= total)).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(total)).alias("share")
    )


def _longer_paths_sql(n: int) -> str:
    """Paths of ``n`` actions: each frequent shorter one with every action after its first place in a session."""
    return f"""
c{n} AS (SELECT c.sid, list_append(c.path, a.action) AS path, min(a.pos) AS pos
         FROM c{n - 1} c JOIN f{n - 1} USING (path) JOIN a ON a.sid = c.sid AND a.pos > c.pos AND a.action IS NOT NULL
         GROUP BY c.sid, c.path, a.action),
f{n} AS (SELECT path, count(*)::BIGINT AS sessions FROM c{n} GROUP BY path HAVING 100 * count(*) >= (SELECT n FROM total))"""


FREQUENT_ACTION_PATHS_SQL = f"""
WITH g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w <= 10000 THEN 0 ELSE 1 END AS new
           FROM user_actions WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
a AS (SELECT action, sum(new) OVER o AS sid, row_number() OVER o AS pos FROM g WINDOW o AS (ORDER BY user_id, ts_ms, seq ROWS UNBOUNDED PRECEDING)),
total AS (SELECT count(DISTINCT sid) AS n FROM a),
c1 AS (SELECT sid, [action] AS path, min(pos) AS pos FROM a WHERE action IS NOT NULL GROUP BY sid, action),
f1 AS (SELECT DISTINCT path FROM c1), {",".join(map(_longer_paths_sql, range(2, MAX_PATH + 1)))}
SELECT path, sessions, sessions / (SELECT n FROM total) AS share
FROM ({" UNION ALL ".join(f"FROM f{n}" for n in range(2, MAX_PATH + 1))})
"""
