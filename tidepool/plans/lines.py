"""Jobs keyed by whole text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.windows import count_window
from tidepool.sources.tables import read_table


def line_count_window(lines: DataFrame) -> DataFrame:
    """On every line, the last three lines with the identical value (by line id)."""
    out = count_window(lines.select("line_id", "value"), ["value"], ["line_id"], "line_id", 3, name="window_line_ids")
    return out.select("line_id", "value", "n", "window_line_ids")


def line_count_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every line, the ids of the last three lines with exactly its text."""
    return line_count_window(read_table(spark, data_dir, "text_lines"))


LINE_COUNT_WINDOW_SQL = """
SELECT line_id, value, least(row_number() OVER w, 3)::INT AS n,
       list(line_id) OVER (PARTITION BY value ORDER BY line_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS window_line_ids
FROM text_lines WINDOW w AS (PARTITION BY value ORDER BY line_id)
"""


def declare_file_table(spark: SparkSession, folder: str, view: str, schema: str = "name STRING") -> None:
    """Declare a folder of text files as a named table, one record per line.

    The one declared column receives each line whole: nothing is split,
    trimmed or dropped, and only ``\\n`` ends a line.
    """
    spark.sql(f"DROP VIEW IF EXISTS {view}")
    spark.sql(
        f"CREATE TEMPORARY VIEW {view} ({schema}) USING text "
        f"OPTIONS (path '{folder}', lineSep '\\n')"
    )


def file_table_query(spark: SparkSession, folder: str, view: str = "landed_lines") -> DataFrame:
    """``SELECT *`` over a folder of landed text files declared as a table."""
    declare_file_table(spark, folder, view)
    return spark.sql(f"SELECT * FROM {view}")


FILE_TABLE_QUERY_SQL = "SELECT value AS name FROM text_lines"
