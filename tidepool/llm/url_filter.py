"""URL filtering: rules by host and path, then a weighted vocabulary.

A url that a rule names takes that rule's verdict. Every other url is read once by an
Aho-Corasick automaton over two vocabularies. A term counts only as a whole word: the
characters on both sides must not be letters or digits. One strict term, or
``soft_limit`` different soft terms, reject the url.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import landed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host and path prefix, verdict) of the production filter.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
#: One of these words is enough to reject a url.
STRICT_TERMS = (
    "adult", "casino", "escort", "hentai", "malware", "phishing", "porn", "sex", "spam", "viagra", "warez", "xxx",
)
#: These words reject a url only together.
SOFT_TERMS = (
    "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "dating", "free", "jackpot", "loan",
    "loans", "nude", "pharmacy", "pills", "poker", "slots", "torrent", "track", "tracker", "win",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits a host (or a parent domain of it) and a path prefix, as a struct."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def term_counter(strict: Sequence[str], soft: Sequence[str]):
    """A vectorised function url -> (strict hits, different soft terms)."""
    terms = {t.lower(): True for t in strict} | {t.lower(): False for t in soft if t not in set(strict)}

    @F.pandas_udf("n_strict long, n_soft long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def hits(url: str | None) -> tuple[int, int]:
            text, n_strict, seen = (url or "").lower(), 0, set()
            for last, term in automaton.iter(text):
                first = last - len(term) + 1
                if (first and text[first - 1].isalnum()) or text[last + 1 : last + 2].isalnum():
                    continue
                if terms[term]:
                    n_strict += 1
                else:
                    seen.add(term)
            return n_strict, len(seen)

        for urls in batches:
            yield pd.DataFrame([hits(u) for u in urls], columns=["n_strict", "n_soft"])

    return count


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """``page_id``, ``url`` and the verdict on every row of ``pages``.

    Adds host, path, the rule that decided (null when the vocabulary did), the term counts
    and ``verdict`` (``allow`` or ``block``). A null url, or one without ``://``, has an
    empty host and path; a null url holds no terms and is allowed. Repeated rows are judged
    alike, other columns are not read, and an empty table gives an empty result.
    """
    if not strict and not soft:
        raise ValueError("the vocabulary is empty")
    judged = pages.select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    judged = judged.withColumns({"host": host, "path": path, "terms": term_counter(strict, soft)("url")})
    judged = judged.withColumn("decided", matching_rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when((F.col("terms.n_strict") > 0) | (F.col("terms.n_soft") >= soft_limit), "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", by_terms).alias("verdict"),
        "terms.n_strict",
        "terms.n_soft",
        "url",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the url of every landed page."""
    return judge_urls(landed(spark, data_dir, "pages"))
