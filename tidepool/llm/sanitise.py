"""Personal data, and the words in the same texts that give it away.

Addresses and numbers are found by pattern. A word can reveal them too: if it occurs hardly
anywhere but in texts with one address, whoever reads the word knows the address.
How much it reveals is estimated from the corpus, as the pointwise mutual information of
word and entity over the entity's own information: 0 for independent words, 1 for words
that are seen with this entity only. Words above one threshold are generalised, and above a
higher one removed.

Copies of a text are no evidence, nor are texts that mostly agree: every word of theirs stands with
the same entities. An entity's texts therefore count once for each of several sketches, and a word must
be seen with the entity in more of what is left than chance explains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.spans import TAGGED_TYPE, listed, matches, parsed, replaced, tagged
from tidepool.llm.tables import landed, saved, sized

# A match may start at the end of the last match or where no character of its first class stands before it.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
WORD = r"(?<![\p{L}\p{M}])[\p{L}\p{M}]{4,}+"

KINDS = ("email", "ip", "card", "phone")
#: Different texts with one entity in which a word must be seen before it counts as evidence.
MIN_TOGETHER = 3
#: Words that may pass for disclosing by chance, in the whole corpus.
CHANCE_WORDS = 0.01
#: Sketches that tell texts apart. Texts that share three quarters of their word triples agree in one of five but for 1 in 1,000.
SKETCHES = 5
#: Entities, or words that disclose them, that are broadcast; more of them are joined by a shuffle.
MAX_BROADCAST = 500_000
GENERALISE_AT, REMOVE_AT = 0.6, 0.9


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit (every second digit from the right counts double)."""
    each = F.transform(F.split(F.reverse(number), ""), lambda d: F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)))
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def entities(text: Column) -> dict[str, Column]:
    """Spans of personal data in ``text`` by kind."""
    size = lambda m: F.length(digits(m["text"]))
    card = lambda m: F.when(size(m).between(12, 19), passes_luhn(digits(m["text"]))).otherwise(False)
    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda m: m["text"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.filter(matches(text, CARD), card),
        "phone": F.filter(matches(text, PHONE), lambda m: size(m).between(9, 15)),
    }


def words_outside(text: Column, emails: Column) -> Column:
    """(word, start, end, name) of every word of ``text`` that is no part of an address; ``name``: it begins with a capital."""
    inside = lambda w: F.exists(emails, lambda e: (w["start"] < e["end"]) & (e["start"] < w["end"]))
    words = F.filter(matches(text, WORD), lambda w: ~inside(w))
    return F.transform(words, lambda w: F.struct(
        F.lower(w["text"]).alias("word"), w["start"].alias("start"), w["end"].alias("end"), w["text"].rlike(r"^\p{Lu}").alias("name")
    ))


def sketches(words: Column) -> Column:
    """``SKETCHES`` numbers for a list of words: the least hash of its word triples, by as many hash functions."""
    triple = lambda seed: lambda w, i: F.xxhash64(F.lit(seed), w["word"], F.get(words, i + 1)["word"], F.get(words, i + 2)["word"])
    return F.array(*(F.coalesce(F.array_min(F.transform(words, triple(seed))), F.lit(0)) for seed in range(SKETCHES)))


def different_texts(rows: DataFrame) -> DataFrame:
    """(entity, row): the texts of each entity without those that agree with another one in a sketch."""
    left = rows.select("row", "sketches", F.explode("entities").alias("entity"))
    for i in range(SKETCHES):
        # The smallest row of each sketch stays; copies are combined before the shuffle.
        left = left.groupBy("entity", F.get("sketches", F.lit(i)).alias("sketch")).agg(F.min(F.struct("row", "sketches")).alias("kept"))
        left = left.select("entity", "kept.row", "kept.sketches")
    return left.select("entity", "row")


def word_frequencies(texts: DataFrame) -> tuple[DataFrame, float]:
    """(word, ``n_word``) over all texts, and the number of texts. Texts that are equal count as one."""
    hashed = texts.select("text", F.xxhash64("text").alias("hash"))
    copies = saved(hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "text-copies")
    weighted = hashed.join(sized(copies, MAX_BROADCAST), "hash", "left").withColumn("weight", 1 / F.coalesce("n", F.lit(1)))
    words = weighted.select("weight", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"))).alias("word"))
    extra = copies.agg(F.sum(F.col("n") - 1)).first()[0] or 0
    return words.groupBy("word").agg(F.sum("weight").alias("n_word")), texts.count() - extra


def disclosing_words(rows: DataFrame, texts: DataFrame, min_together: int = MIN_TOGETHER) -> DataFrame:
    """(entity, word, ``disclosure``) for words seen with an entity in at least ``min_together`` different texts.

    ``rows`` has the arrays ``entities`` and ``words`` for each text. Counts run over all of ``texts``.
    """
    seen = saved(different_texts(rows), "texts-of-entities")
    # An entity in fewer texts cannot be seen with any word often enough.
    n_entity = saved(seen.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= min_together), "repeated-entities")
    n_word, n = word_frequencies(texts)
    seen = seen.join(sized(n_entity.select("entity"), MAX_BROADCAST), "entity")
    words = rows.select("row", F.explode(F.array_distinct("words.word")).alias("word"))
    together = seen.join(words, "row").groupBy("entity", "word").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= min_together)
    counted = saved(together, "words-with-entities").join(n_entity, "entity").join(n_word, "word")
    counted = counted.withColumn("n_word", F.greatest("n_word", "n_both"))
    expected = F.col("n_entity") * F.col("n_word") / n
    shared = F.log(F.col("n_both") / expected)
    # So many texts or more would have both by chance with a probability below exp(-surprise).
    surprise = F.col("n_both") * shared - F.col("n_both") + expected
    own = F.log((n + 1) / F.col("n_entity"))
    by_chance = surprise < F.log(F.lit(max(n, 1) / CHANCE_WORDS))
    return counted.where((shared > 0) & ~by_chance).select("entity", "word", (shared / own).alias("disclosure"))


def find_personal_data(docs: DataFrame, generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT) -> DataFrame:
    """``doc_id``, counts and spans of the personal data in each whole text of ``docs``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the patterns, and ``base_sha256`` is
    the digest of their spans. ``spans`` adds words that disclose an entity of the same text, wherever they stand in
    it: ``name`` and ``general`` are to be generalised, ``remove`` to be removed. Null and empty texts have no spans.
    Every row is returned, repeated ones too; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text"), *(spans.alias(kind) for kind, spans in entities(text).items()))
    base = F.concat(*(tagged(F.col(kind), kind, rank) for rank, kind in enumerate(KINDS)))
    every = F.concat(*KINDS)
    holds = F.size(every) > 0
    # One short row for each text; the row numbers are fixed by writing them.
    rows = saved(
        found.select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
            base.alias("base"),
            F.when(holds, F.array_distinct(F.transform(every, lambda e: e["text"]))).alias("entities"),
            F.when(holds, words_outside(F.col("text"), F.col("email"))).alias("words"),
        ).withColumn("sketches", F.when(F.col("words").isNotNull(), sketches(F.col("words")))),
        "personal-data",
    )
    words = disclosing_words(rows.where("entities is not null"), docs.select("text")).where(F.col("disclosure") >= generalise_at)
    words = saved(words, "disclosing-words")
    telling = sized(words.select("entity").distinct(), MAX_BROADCAST)
    removed = F.col("disclosure") >= remove_at
    extra = (
        rows.select("row", "words", F.explode("entities").alias("entity")).join(telling, "entity")
        .select("row", "entity", F.inline("words"))
        .join(sized(words, MAX_BROADCAST), ["entity", "word"])
        .groupBy("row", "start", "end", "name").agg(F.max("disclosure").alias("disclosure"))
        .select(
            "row",
            F.struct(
                "start", F.when(removed, 6).when(F.col("name"), 5).otherwise(4).alias("rank"), "end",
                F.when(removed, "remove").when(F.col("name"), "name").otherwise("general").alias("kind"),
            ).alias("span"),
        )
        .groupBy("row").agg(F.collect_list("span").alias("extra"))
    )
    none = F.array().cast(TAGGED_TYPE)
    return rows.join(extra, "row", "left").select(
        "doc_id",
        *(f"n_{kind}" for kind in KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", F.coalesce("extra", none))).alias("spans"),
    )


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` without the personal data and disclosing words that ``spans`` lists.

    Entities give way to their kind in brackets, generalised words to their class, ``[name]`` or ``[word]``; removed words vanish.
    """
    return replaced(text, parsed(spans), {"general": "[word]", "remove": ""})


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every landed document."""
    return find_personal_data(landed(spark, data_dir, "documents"))
