"""Table-style operators: filters, expression groups, tags and changelogs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_changelog(df: DataFrame) -> DataFrame:
    """Rows as an insert-only changelog: a leading ``is_add`` flag, always true.

    Every query here only inserts, so no row is ever retracted.
    """
    return df.select(F.lit(True).alias("is_add"), "*")


def tag_rows(df: DataFrame, tags: Mapping[str, Column], name: str = "tags") -> DataFrame:
    """Give each row the list of tag names whose condition holds (null: no)."""
    arr = F.array(*[F.when(cond, F.lit(tag)) for tag, cond in tags.items()])
    return df.withColumn(name, F.filter(arr, lambda t: t.isNotNull()))


def select_tagged(df: DataFrame, *tags: str, name: str = "tags") -> DataFrame:
    """Rows carrying any of ``tags``."""
    return df.where(F.arrays_overlap(F.col(name), F.array(*[F.lit(t) for t in tags])))


def group_by_expression(df: DataFrame, expr: Column, alias: str, *aggs: Column) -> DataFrame:
    """Group by an aliased expression (null forms its own group)."""
    return df.groupBy(expr.alias(alias)).agg(*aggs)


def even(col: Column) -> Column:
    """Remainder keeps the dividend's sign (-1 % 2 is -1), so -1 is odd."""
    return col % 2 == 0
