"""Rows a DDL-declared table would refuse are quarantined, the rest accepted."""

from tidepool.sinks.jdbc import column_types, declared_table_split, parse_columns

DDL = "name VARCHAR(20) NOT NULL, age INT"


def test_parse_columns():
    assert parse_columns(DDL) == [("name", "VARCHAR", 20, True), ("age", "INT", None, False)]
    assert column_types(DDL) == "name VARCHAR(20), age INT"


def test_split_by_declared_table(spark):
    # Made-up names: empty is allowed, 20 code points fit, 21 do not, nor null.
    rows = [("", 1), ("a" * 20, 2), ("b" * 21, 3), (None, 4), ("Åsa Ærø", None), (" padded ", 5), ("é" * 20, 6)]
    df = spark.createDataFrame(rows, "name string, age int")
    ok, bad = declared_table_split(df, DDL)
    assert sorted(r.age for r in ok.collect() if r.age is not None) == [1, 2, 5, 6]
    assert {(r.age, r.reason) for r in bad.collect()} == {(3, "name_too_long"), (4, "name_null")}
    assert ok.count() + bad.count() == len(rows)
