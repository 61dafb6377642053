"""Splitting, parsing and window-start rules."""

import pytest
from pyspark.sql import functions as F
from tidepool.functions.timefn import sliding_starts_ms, utc_day_of_ms, window_start_ms
from tidepool.functions.tokens import split_tokens

# The JVM's String.split on a single space, for these inputs.
TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a \n", ["a", "\n"]),
    ("a\tb", ["a\tb"]),
    ("a  \r", ["a", "", "\r"]),
    ("hello hi", ["hello", "hi"]),
]


def test_split_tokens(spark):
    df = spark.createDataFrame([(v,) for v, _ in TOKEN_CASES] + [(None,)], "v string")
    got = [r.t for r in df.select(split_tokens(F.col("v")).alias("t")).collect()]
    assert got == [t for _, t in TOKEN_CASES] + [None]


def test_split_on_commas(spark):
    cases = [("a,,b,", ["a", "", "b"]), (",,x", ["", "", "x"]), (",,", []), ("", [""]), ("a, b", ["a", " b"])]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    assert [r.t for r in df.select(split_tokens(F.col("v"), ",").alias("t")).collect()] == [t for _, t in cases]


def test_window_starts(spark):
    row = spark.range(1).select(
        sliding_starts_ms(F.lit(10000).cast("bigint"), 5000, 2000).alias("a"),
        sliding_starts_ms(F.lit(11000).cast("bigint"), 5000, 2000).alias("b"),
        window_start_ms(F.lit(-1).cast("bigint"), 4000).alias("c"),
        utc_day_of_ms(F.lit(86_399_999).cast("bigint")).alias("d"),
    ).first()
    assert row.a == [6000, 8000, 10000]
    assert row.b == [8000, 10000]
    assert row.c == -4000
    assert str(row.d) == "1970-01-01"
