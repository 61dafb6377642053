"""Licence scanning against plain searches, on made-up texts around licence notices."""

import random
import re

from tidepool.llm import licences


def runs_in(sequences):
    return {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1)}


def test_automaton_knows_the_longest_run_and_every_phrase():
    rng = random.Random(2)
    for _ in range(60):
        templates = [(str(i), " ".join(rng.choice("abc") for _ in range(rng.randrange(1, 12)))) for i in range(3)]
        phrases = {" ".join(rng.choice("abcd") for _ in range(rng.randrange(1, 4))): str(i) for i in range(3)}
        automaton = licences.LicenceAutomaton(templates, phrases)
        known = runs_in([text.split() for text in [*(text for _, text in templates), *phrases]])
        words = [rng.choice("abcde") for _ in range(60)]
        found, chains = automaton.scan([w.encode() for w in words], 1, 0)
        expected = [(i, label) for phrase, label in phrases.items() for i in range(60) if words[i : i + len(phrase.split())] == phrase.split()]
        assert sorted(found) == sorted(expected)
        # Every run that cannot be extended to the right is covered by a chain of each template that holds it.
        for i in range(60):
            longest = max((k for k in range(i + 2) if tuple(words[i + 1 - k : i + 1]) in known), default=0)
            if longest and tuple(words[i + 1 - longest : i + 2]) not in known or i == 59:
                for number, text in enumerate(text for _, text in templates):
                    if longest and tuple(words[i + 1 - longest : i + 1]) in runs_in([text.split()]):
                        assert any(c.start <= i + 1 - longest and c.end >= i + 1 for c in chains[number]), (templates, phrases, words, i)


def test_places_and_labels(spark):
    notices = dict(licences.TEMPLATES)
    mit, apache = notices["mit-notice"], notices["apache-2.0"]
    changed = mit.replace("free of charge", "without any charge").replace("sublicense, ", "")
    texts = [
        None, "", " .\n", "Released under the MIT License.\nMIT-LICENSE mit\xa0license", "GNU general\tPublic LICENSE; cc by cc by",
        f"Some words before. {changed} And after.", apache[: len(apache) // 3], "the of and to in for software " * 5_000,
        "mit licenses, apache 2 license", f"{apache}\n\n{mit}",
    ]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = {r.doc_id: r for r in licences.scan_licences(table).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(places))
        assert (rows[i].first_word, rows[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert rows[i].base_labels == ",".join(sorted({label for _, label in places}))
    assert rows[5].labels == "mit-notice" and 0.9 < rows[5].score < 1
    assert rows[5].spans == f"mit-notice:3:{rows[5].n_words - 2}"
    assert rows[6].labels == "apache" and rows[7].labels == "" and rows[7].score < 0.2
    assert rows[9].labels == "apache,apache-2.0,mit-notice" and rows[9].score == 1
    assert rows[0].score == rows[1].score == 0


def test_no_rows(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
