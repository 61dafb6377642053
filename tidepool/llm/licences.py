"""Licence texts in documents, found word by word with one suffix automaton.

The automaton holds every run of words of all licence templates. It reads a text once and knows at
each word the longest run that ends there and stands in some template. Runs that cannot be extended
are matches; those that follow each other in the text and in the same template are chained into one
span, so small changes (a name, a year, a reworded clause) do not break it. A template whose words are
covered well enough gives its label, and short phrases that name a licence count wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import landed

#: Digits, letters and all bytes of non-ASCII characters are parts of words; A-Z is lowered.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: (label, text) of standard notices. Names and years are left out.
TEMPLATES = (
    ("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""),
    ("bsd-2-clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution."""),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("gpl-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for
        more details."""),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("mit-notice", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("mpl-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
)
#: Shortest match that can be part of a chain, and the most words between two matches of one.
MIN_MATCH, MAX_GAP = 4, 20
#: Share of a template's words that a chain must cover for its label.
MIN_COVERED = 0.7


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Chain(NamedTuple):
    """Matches that follow each other: first and end word in the text, end in the template, words covered."""

    start: int
    end: int
    template_end: int
    covered: int


class LicenceAutomaton:
    """All runs of words of the templates and phrases. State 0 is the empty run."""

    def __init__(self, templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]):
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # by template: where the state's run first ends in it
        self.labels, self.sizes = [label for label, _ in templates], []
        for number, (_, text) in enumerate(templates):
            tokens = [self.ids.setdefault(w, len(self.ids)) for w in words_of(text)]
            self.sizes.append(len(tokens))
            self.add(tokens, number)
        named = []
        for phrase, label in phrases.items():
            tokens = [self.ids.setdefault(w, len(self.ids)) for w in words_of(phrase)]
            named.append((self.add(tokens, None), len(tokens), label))
        # Longer runs first: what is at the end of a run also ends where the run does.
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            above = self.ends[self.link[state]]
            for template, end in self.ends[state].items():
                above[template] = min(end, above.get(template, end))
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.link]  # (words, label) of phrases at the end of a run
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            own = [(size, label) for s, size, label in named if s == state]
            self.phrases[state] = own + self.phrases[self.link[state]]

    def new_state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.link) - 1

    def add(self, tokens: list[int], template: int | None) -> int:
        """Add all runs of ``tokens``; returns the state of the whole sequence."""
        last = 0
        for end, token in enumerate(tokens, 1):
            last = self.extend(last, token)
            if template is not None:
                self.ends[last].setdefault(template, end)
        return last

    def extend(self, last: int, token: int) -> int:
        length = self.length[last] + 1
        known = self.next[last].get(token)
        if known is not None:  # another sequence has this run already
            return known if self.length[known] == length else self.split(last, token, known)
        state, at = self.new_state(length, {}, 0), last
        while at >= 0 and token not in self.next[at]:
            self.next[at][token] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][token]
            self.link[state] = known if self.length[known] == self.length[at] + 1 else self.split(at, token, known)
        return state

    def split(self, at: int, token: int, known: int) -> int:
        """Give the runs of ``known`` that come from ``at`` and shorter ones a state of their own."""
        state = self.new_state(self.length[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = state
        while at >= 0 and self.next[at].get(token) == known:
            self.next[at][token] = state
            at = self.link[at]
        return state

    def scan(self, words: list[bytes], min_match: int, max_gap: int) -> tuple[list[tuple[int, str]], list[list[Chain]]]:
        """(first word, label) of every phrase, and the chains of each template."""
        phrases: list[tuple[int, str]] = []
        done: list[list[Chain]] = [[] for _ in self.labels]
        open_chains: list[list[Chain]] = [[] for _ in self.labels]
        tokens = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        places = np.flatnonzero(tokens >= 0)
        state = length = 0
        at = -2

        def match() -> None:
            """The run that ends at ``at`` cannot be extended."""
            if length >= min_match:
                for template, end in self.ends[state].items():
                    self.chain(Chain(at + 1 - length, at + 1, end, length), open_chains[template], done[template], max_gap)

        for place, token in zip(places.tolist(), tokens[places].tolist()):
            if place != at + 1:
                match()
                state = length = 0
            elif token not in self.next[state]:
                match()
                while state and token not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            at = place
            if token in self.next[state]:
                state = self.next[state][token]
                length += 1
            for size, label in self.phrases[state]:
                if size <= length:
                    phrases.append((at + 1 - size, label))
        match()
        for closed, still in zip(done, open_chains):
            closed += still
        return phrases, done

    @staticmethod
    def chain(match: Chain, still: list[Chain], closed: list[Chain], max_gap: int) -> None:
        """Append a match to the open chain that covers most with it, or begin a new chain."""
        best = match
        for chain in list(still):
            if match.start - chain.end > max_gap:  # matches come in order of their ends
                still.remove(chain)
                closed.append(chain)
                continue
            # What two matches share, in the text or in the template, counts once.
            new = min(match.covered, match.end - chain.end, match.template_end - chain.template_end)
            if new > 0 and chain.covered + new > best.covered:
                best = Chain(chain.start, match.end, match.template_end, chain.covered + new)
        still.append(best)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_covered: float = MIN_COVERED,
    min_match: int = MIN_MATCH,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """The licences that each whole text of ``docs`` names or quotes.

    ``n_words``; ``n_base``, the places of phrases, with their smallest and largest start (``first_word``,
    ``last_word``) and labels (``base_labels``); ``labels`` with those of covered templates; ``score``, the largest
    share of a template that is covered, and 1 where a phrase stands; ``spans``, the covered templates as
    ``label:first word:end``.

    Null and empty texts have no words and a score of 0. Repeated rows are scanned alike, other columns are not read,
    and an empty table gives no rows.
    """
    automaton = LicenceAutomaton(templates, phrases)

    def judge(text: bytes | None) -> tuple:
        words = (text or b"").translate(WORD_BYTES).split()
        places, chains = automaton.scan(words, min_match, max_gap)
        spans, best = set(), float(bool(places))
        for label, size, found in zip(automaton.labels, automaton.sizes, chains):
            for chain in found:
                best = max(best, chain.covered / size)
                if chain.covered >= min_covered * size:
                    spans.add((chain.start, chain.end, label))
        starts, named = [start for start, _ in places], {label for _, label in places}
        labels = named | {label for *_, label in spans}
        listed = ",".join(f"{label}:{start}:{end}" for start, end, label in sorted(spans))
        return (len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(named)), ",".join(sorted(labels)), best, listed)

    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")
    types = (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(), pa.string())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(judge(text.as_py()) for text in batch["text"]))) or [()] * len(names)
            yield pa.record_batch([batch["doc_id"], *map(pa.array, rows, types)], ["doc_id", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan,
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans string",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences in every landed document."""
    return scan_licences(landed(spark, data_dir, "documents"))
