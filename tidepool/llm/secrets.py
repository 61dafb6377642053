"""Secret scanning: plain patterns, then credentials that come in parts.

Assigned passwords and tokens, access identifiers and long hexadecimal strings are reported
wherever they stand. A string that merely looks random, or an endpoint, says little alone.
These weak candidates are joined by interval with the other parts of the same text and are
reported only when a complementary part starts within ``reach`` characters.

Everything is a Spark expression over one row, so the scan has no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.spans import bound, listed, matches, near, replaced, tagged
from tidepool.llm.tables import landed

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Letters and digits in one run, so a shorter run can hold no longer match.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: 20 or more characters of a random-looking string; upper case, lower case and a digit are required.
KEY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
ENDPOINT = r"(?:https?|s3|ftp|jdbc:[a-z0-9]+|mongodb|redis|amqp)://[^\x20\x09-\x0D\"'<>]++"
#: Furthest distance in characters between the starts of two parts of one credential.
REACH = 200


def secret_spans(text: Column, reach: int = REACH) -> Column:
    """Tagged spans of the secrets in a text: ``base`` has the plain kinds, ``weak`` the linked parts."""
    long_enough = lambda m: F.length(F.regexp_extract(m["text"], ASSIGN, 2)) >= 12
    mixed = lambda m: m["text"].rlike("[0-9]") & m["text"].rlike("[A-Z]") & m["text"].rlike("[a-z]")
    found = F.struct(
        F.filter(matches(text, ASSIGN), long_enough).alias("assign"),
        matches(text, ACCESS).alias("access"),
        matches(text, HEX).alias("hex"),
        F.filter(matches(text, KEY), mixed).alias("key"),
        matches(text, ENDPOINT).alias("endpoint"),
    )

    def link(f: Column) -> Column:
        keys = near(f["key"], F.concat(f["access"], f["endpoint"]), reach)
        endpoints = near(f["endpoint"], F.concat(f["assign"], f["access"], f["hex"], f["key"]), reach)
        base = F.concat(*(tagged(f[kind], kind, rank) for rank, kind in enumerate(("assign", "access", "hex"))))
        return F.struct(base.alias("base"), F.concat(tagged(keys, "key", 3), tagged(endpoints, "endpoint", 4)).alias("weak"))

    return bound(found, link)


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``doc_id``, counts and spans of the secrets in each whole text of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the plain kinds, and ``base_sha256`` is the
    digest of their spans. ``spans`` adds ``key`` and ``endpoint``: weak candidates next to a
    complementary part. An endpoint complements any secret; an access identifier or an endpoint
    complements a key. Null and empty texts have no spans. Repeated rows are scanned alike and
    other columns are not read.
    """
    found = docs.select("doc_id", secret_spans(F.coalesce("text", F.lit("")), reach).alias("found"))
    base, weak = F.col("found.base"), F.col("found.weak")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.concat(base, weak)).alias("spans"),
        F.size(weak).cast("long").alias("n_linked"),
    )


def mask_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets; all else stays as it is."""
    masked = bound(F.col("text"), lambda t: bound(secret_spans(t, reach), lambda f: replaced(t, F.concat(f["base"], f["weak"]))))
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every landed document."""
    return find_secrets(landed(spark, data_dir, "documents"))
