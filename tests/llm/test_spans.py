"""Spans and their neighbours against plain loops."""

import random
import re

from pyspark.sql import functions as F

from tidepool.llm.spans import matches, near


def test_matches_have_the_places_of_a_plain_search(spark):
    rng = random.Random(4)
    texts = ["", "x", "ab", " ab ab"] + ["".join(rng.choice(["ab", "é", " ", "😀", "a"]) for _ in range(n)) for n in (50, 500, 2000)]
    table = spark.createDataFrame([(t,) for t in texts], "text string").select("text", matches(F.col("text"), "(?:ab)+").alias("m"))
    for r in table.collect():
        assert [tuple(s) for s in r.m] == [(m.start(), m.end(), m[0]) for m in re.finditer("(?:ab)+", r.text)]


def test_near_equals_all_pairs(spark):
    rng = random.Random(5)
    rows = [([(rng.randrange(size),) for _ in range(rng.randrange(9))], [(rng.randrange(size),) for _ in range(rng.randrange(5))])
            for size in (1, 10, 25, 200) for _ in range(60)]
    table = spark.createDataFrame(rows, "p array<struct<start:int>>, o array<struct<start:int>>")
    for r in table.select("p", "o", near(F.col("p"), F.col("o"), 10).alias("found")).collect():
        assert r.found == [p for p in r.p if any(abs(p.start - o.start) <= 10 for o in r.o)]
