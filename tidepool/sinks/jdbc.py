"""Relational tables as sinks, through Spark's JDBC writer.

``append_rows`` inserts rows as they are (no upsert), one micro-batch at a
time; a batch is recorded in a marker folder once written and skipped if it
is delivered again.  ``declared_table_split`` checks rows against a table
declared by DDL, so rows the table would refuse go to quarantine instead of
failing the whole insert.

A marker is written after its batch commits, so a crash between the two
can still repeat that one batch; a target that must never see a repeat needs
a unique key on the written rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_COLUMN = re.compile(r"^\s*(\w+)\s+(\w+)(?:\s*\(\s*(\d+)\s*\))?(\s+NOT\s+NULL)?\s*$", re.IGNORECASE)


def parse_columns(ddl: str) -> list[tuple[str, str, int | None, bool]]:
    """``name VARCHAR(20) NOT NULL, age INT`` -> [(name, type, length, not_null), ...]."""
    cols = []
    for part in ddl.split(","):
        m = _COLUMN.match(part)
        if not m:
            raise ValueError(f"unsupported column declaration: {part.strip()!r}")
        name, typ, length, not_null = m.groups()
        cols.append((name, typ.upper(), int(length) if length else None, bool(not_null)))
    return cols


def refusal_reason(ddl: str) -> Column:
    """Why the declared table would refuse a row, or null: a null in a NOT NULL
    column, or text longer than a VARCHAR's length (in code points)."""
    reason = F.lit(None).cast("string")
    for name, typ, length, not_null in reversed(parse_columns(ddl)):
        if length is not None and typ in ("VARCHAR", "CHAR"):
            reason = F.when(F.char_length(F.col(name)) > F.lit(length), F.lit(f"{name}_too_long")).otherwise(reason)
        if not_null:
            reason = F.when(F.col(name).isNull(), F.lit(f"{name}_null")).otherwise(reason)
    return reason


def declared_table_split(rows: DataFrame, ddl: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with ``reason``) for a DDL-declared table."""
    marked = rows.withColumn("reason", refusal_reason(ddl))
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def column_types(ddl: str) -> str:
    """The DDL's column types in the form of Spark's ``createTableColumnTypes``."""
    return ", ".join(f"{n} {t}({ln})" if ln else f"{n} {t}" for n, t, ln, _ in parse_columns(ddl))


def append_rows(batch: DataFrame, batch_id: int, url: str, table: str, properties: dict, marker_dir: str,
                ddl: str | None = None) -> None:
    """Insert a micro-batch's rows into ``table`` once, creating it from ``ddl`` if missing."""
    spark = batch.sparkSession
    marker = f"{marker_dir}/batch_id={batch_id}"
    try:
        spark.read.parquet(marker)
        return
    except AnalysisException:
        pass
    writer = batch.write.mode("append")
    if ddl:
        writer = writer.option("createTableColumnTypes", column_types(ddl))
    writer.jdbc(url, table, properties=properties)
    spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("overwrite").parquet(marker)
