"""Jobs over the student register (name, age)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.tables import as_changelog, even, group_by_expression, tag_rows
from tidepool.sources.tables import read_table


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def adult_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students older than 20 (null ages are dropped)."""
    return _students(spark, data_dir).where(F.col("age") > 20).select("student_id", "name", "age")


ADULT_STUDENTS_SQL = "SELECT student_id, name, age FROM students WHERE age > 20"


def age_parity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students counted per ``age % 2`` (sign of the dividend kept; null kept)."""
    return group_by_expression(
        _students(spark, data_dir), F.col("age") % 2, "parity", F.count(F.lit(1)).alias("students")
    ).select(F.col("parity").cast("int"), "students")


AGE_PARITY_GROUPS_SQL = """
SELECT CAST(CASE WHEN age IS NULL THEN NULL WHEN age < 0 THEN -((-age) % 2) ELSE age % 2 END AS INTEGER) AS parity,
       count(*)::BIGINT AS students
FROM students GROUP BY 1
"""


def even_odd_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student tagged even or odd by age; ``in_even`` selects the even stream."""
    age = F.col("age")
    tagged = tag_rows(_students(spark, data_dir), {"even": even(age), "odd": ~even(age)})
    return tagged.select(
        "student_id", "age", "tags", F.array_contains("tags", F.lit("even")).alias("in_even")
    )


EVEN_ODD_SPLIT_SQL = """
SELECT student_id, age,
       CASE WHEN age IS NULL THEN []::VARCHAR[] WHEN age % 2 = 0 THEN ['even'] ELSE ['odd'] END AS tags,
       coalesce(age % 2 = 0, false) AS in_even
FROM students
"""


def student_name_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's name as an insert-only changelog row."""
    named = _students(spark, data_dir).select("name", "age").toDF("name", "age")
    return as_changelog(named.select("name"))


STUDENT_NAME_CHANGELOG_SQL = "SELECT true AS is_add, name FROM students"

STREAM_SQL_JOB_SQL = "SELECT true AS is_add, name, age FROM students WHERE age % 2 = 0"

STUDENT_PAIRS_SQL = "SELECT name, age FROM students"
