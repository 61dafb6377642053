"""Tokenizing with the splitting rules of the classic streaming word count.

A line is split on one separator character the way the JVM's ``String.split``
does it: the empty string is one empty token; trailing separators are dropped,
and a line of separators only gives no tokens; leading and inner empty tokens
are kept.  Nothing is trimmed, case-folded or normalized, so tabs, carriage
returns and punctuation stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(value: Column, sep: str = " ") -> Column:
    """``array<string>`` of the tokens of ``value``; null for a null value."""
    if len(sep) != 1:
        raise ValueError("the separator is one character")
    cls = "[" + ("\\" + sep if sep in "\\^]-[" else sep) + "]"
    # \z anchors at the very end; $ would also match before a final \r or \n.
    stripped = F.regexp_replace(value, cls + "+\\z", "")
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, cls, -1))
    )


def token_rows(df, value: str, sep: str = " ", token: str = "token", pos: str | None = None):
    """One row per token of ``df[value]``, keeping the other columns.

    With ``pos`` set, adds the 0-based position of the token in its line.
    A null value gives no rows.
    """
    others = [c for c in df.columns if c != value]
    tokens = split_tokens(F.col(value), sep)
    if pos:
        return df.select(*others, F.posexplode(tokens).alias(pos, token)).withColumn(pos, F.col(pos).cast("int"))
    return df.select(*others, F.explode(tokens).alias(token))
