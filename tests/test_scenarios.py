"""Small end-to-end scenarios: a word count written and read back, and a rule
replaced while actions flow."""

from tidepool.operators.rules import match_rules, neighbour_pairs
from tidepool.plans.words import word_count_batch
from tidepool.sinks.text import read_word_counts, write_word_counts


def test_word_count_writes_and_reads_back(spark, scratch):
    lines = spark.createDataFrame([("hello hi",), ("hello you",), ("are i",)], "value string")
    out = f"{scratch}/counts"
    write_word_counts(word_count_batch(lines), out)
    got = {(r.word, r["count"]) for r in read_word_counts(spark, out).collect()}
    assert got == {("you", 1), ("hello", 2), ("are", 1), ("i", 1), ("hi", 1)}
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text == ["are 1", "hello 2", "hi 1", "i 1", "you 1"]


ACTIONS = [(0, 1001, "login"), (1, 1003, "pay"), (2, 1002, "car"), (3, 1001, "logout"), (4, 1003, "car"), (5, 1002, "logout")]


def _alerts(spark, rules):
    acts = spark.createDataFrame([(s, u, a, s) for s, u, a in ACTIONS], "seq long, user_id long, action string, ts_ms long")
    pairs = neighbour_pairs(acts, ["user_id"], ["seq"], ["seq", "action"])
    rules_df = spark.createDataFrame(rules, "rule_id long, first_action string, second_action string, valid_from_ms long")
    return sorted((r.user_id, r.rule_id) for r in match_rules(pairs, rules_df, "prev_action", "action", "ts_ms").collect())


def test_rule_in_force_decides(spark):
    assert _alerts(spark, [(1, "login", "logout", 0)]) == [(1001, 1)]
    # Replaced by (car, logout) from the fourth action: both 1001's and 1002's
    # second actions fall under it, and only 1002's pair equals it.
    assert _alerts(spark, [(1, "login", "logout", 0), (2, "car", "logout", 3)]) == [(1002, 2)]
    # From the fifth action on, 1001's logout is still judged by the first rule.
    assert _alerts(spark, [(1, "login", "logout", 0), (2, "car", "logout", 4)]) == [(1001, 1), (1002, 2)]
    # A rule tied on its start time with a greater id wins.
    assert _alerts(spark, [(1, "login", "logout", 0), (3, "car", "pay", 0)]) == []
    # Before the first rule nothing can match.
    assert _alerts(spark, [(1, "login", "logout", 4)]) == []
