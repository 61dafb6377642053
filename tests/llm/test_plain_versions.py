"""Url verdicts and quality counts against plain versions, on random made-up rows."""

import random
import re

from tidepool.llm import quality, url_filter


def plain_verdict(url):
    host, path = "", ""
    if "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
    fits = []
    for rule, verdict in url_filter.RULES:
        domain, start = rule.split("/", 1)
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{start}"):
            fits.append((len(rule), rule, verdict))
    if fits:
        return host, path, *max(fits)[1:]
    has = lambda term: re.search(rf"(?<![a-z0-9]){term}(?![a-z0-9])", url.lower())
    bad = any(map(has, url_filter.STRICT_TERMS)) or sum(map(bool, map(has, url_filter.SOFT_TERMS))) >= 2
    return host, path, None, "block" if bad else "allow"


def test_url_verdicts(spark):
    rng = random.Random(2)
    parts = ["example", "Net", "com", "org", "de", "en", "fr", "free", "bets", "casino", "win", ".", ".", "/", "/", "-", "?", "#", "://"]
    urls = ["http://" * rng.randrange(2) + "".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(3000)]
    urls += [f"http://{host}{path}" for host in ("a.example.net", "example.com", "x.org") for path in ("", "/", "/en/1", "/de/", "/fr/?x")]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: plain_verdict(u) for i, u in enumerate(urls)}


def test_quality_counts():
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choice(["a", "b", "é", "#", " ", " ", " ", "\n", "\t", " "]) for _ in range(rng.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = [len(words), len("".join(words)), text.count("#"), len(lines) - len(set(lines)), len(repeated)]
        assert quality.statistics(text)[0] == expected, text
