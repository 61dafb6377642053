"""Matching neighbouring actions against a versioned rule table.

Exactly one rule is in force at a time: the one with the greatest
``valid_from_ms`` not after the event, ties going to the greater ``rule_id``.
Pairs of neighbouring actions are formed independently of the rules (ordered
scan per user), then joined to the rule whose validity range holds the second
action's time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.sequence import ordered_scan

# Broadcast the rule ranges only up to this many rows; beyond it the join is
# planned by Spark like any other.
MAX_BROADCAST_RULES = 100_000


def rule_ranges(rules: DataFrame) -> DataFrame:
    """Each rule with ``valid_to_ms``, when the next rule replaces it (null: still
    in force).  A rule tied with a greater id gets an empty range.

    The rule table is a small control table, so one ordered window over all of
    it is fine.
    """
    w = Window.orderBy("valid_from_ms", "rule_id")
    return rules.withColumn("valid_to_ms", F.lead("valid_from_ms").over(w))


def neighbour_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Every row with a previous row of its key, with ``prev_<c>`` for ``c`` in ``carry``."""
    lags = {f"prev_{c}": (c, 1) for c in carry}
    scanned = ordered_scan(df, keys, order, lags=lags, position="_pos")
    return scanned.where(F.col("_pos") > 0).drop("_pos")


def match_rules(pairs: DataFrame, rules: DataFrame, first: str, second: str, ts: str) -> DataFrame:
    """Pairs whose ``first``/``second`` values equal the rule in force at ``ts``.

    Adds ``rule_id``.  Comparison is exact; a null action never matches.
    """
    ranges = rule_ranges(rules).select(
        "rule_id", F.col("first_action").alias("_r_first"), F.col("second_action").alias("_r_second"),
        "valid_from_ms", "valid_to_ms",
    )
    small = ranges.count() <= MAX_BROADCAST_RULES
    side = F.broadcast(ranges) if small else ranges
    cond = (
        (F.col(first) == F.col("_r_first"))
        & (F.col(second) == F.col("_r_second"))
        & (F.col("valid_from_ms") <= F.col(ts))
        & (F.col("valid_to_ms").isNull() | (F.col(ts) < F.col("valid_to_ms")))
    )
    return pairs.join(side, cond).drop("_r_first", "_r_second", "valid_from_ms", "valid_to_ms")


def rule_candidates(pairs: DataFrame, rules: DataFrame, first: str, second: str, ts: str) -> DataFrame:
    """Pairs joined to every rule with the same action pair, in force or not.

    Adds ``rule_id`` and ``in_force`` (the rule was the one in force at ``ts``),
    for judging how a rule would have fired over a period.
    """
    ranges = rule_ranges(rules).select(
        "rule_id", F.col("first_action").alias("_r_first"), F.col("second_action").alias("_r_second"),
        "valid_from_ms", "valid_to_ms",
    )
    side = F.broadcast(ranges) if ranges.count() <= MAX_BROADCAST_RULES else ranges
    joined = pairs.join(side, (F.col(first) == F.col("_r_first")) & (F.col(second) == F.col("_r_second")))
    in_force = (F.col("valid_from_ms") <= F.col(ts)) & (F.col("valid_to_ms").isNull() | (F.col(ts) < F.col("valid_to_ms")))
    return joined.withColumn("in_force", in_force).drop("_r_first", "_r_second", "valid_from_ms", "valid_to_ms")
