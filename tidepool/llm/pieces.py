"""Subword encoding and decoding with the pieces of a sentence-piece model.

One Aho-Corasick automaton holds all pieces. It reads a text once; at each character it
follows its output links to every piece that ends there, and each of them relaxes the best
score of that position. The best path back from the end is the encoding. Characters that no
piece covers are written as bytes, so decoding restores every text exactly.

Models of merged pairs score a piece by its place in the order of merges, so a sum of scores
says nothing about a whole text. For them, two pieces may follow each other only if merging
their joint text gives these two again. That leaves the one path that merging the whole text
gives, so the ids are those that the model's own encoder writes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.tables import landed

SPACE = "▁"
#: How much worse than the worst piece a character written as bytes is.
BYTE_PENALTY = 10.0
#: The score of a text that is no piece.
NEVER = float("-inf")
#: Encodings of words that one task remembers, at most.
REMEMBERED_WORDS = 400_000
#: Neighbouring pieces of which one task remembers whether they may follow each other, at most.
REMEMBERED_PAIRS = 400_000


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: its text pieces as (text, id, score), and the ids of the 256 bytes.

    ``merged`` tells that the pieces come from merging pairs, the highest score first.
    """

    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    merged: bool = False

    @property
    def by_words(self) -> bool:
        """Whether a space stands only at the front of pieces and no piece holds a line break."""
        return not any(re.search(r"[^ ] |\n", text) for text, _, _ in self.pieces)


def read_pieces(model_file: str) -> Pieces:
    """Read a ``.model`` file. It must have byte pieces, since texts must survive a round trip.

    Models of merged pairs are known by their scores: whole numbers, where others have logarithms.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = tuple(i for i in ids if model.is_byte(i))
    if len(byte_ids) != 256:
        raise ValueError(f"{model_file} has no byte pieces")
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    texts = tuple((model.id_to_piece(i).replace(SPACE, " "), i, model.get_score(i)) for i in ids if not special(i))
    return Pieces(texts, byte_ids, merged=all(score.is_integer() for _, _, score in texts))


class Encoder:
    """Encodes and decodes single texts; one is built in each task."""

    def __init__(self, vocabulary: Pieces):
        self.alone = {text for text, _, _ in vocabulary.pieces if len(text) == 1}
        self.automaton = ahocorasick.Automaton()
        for text, i, score in vocabulary.pieces:
            if not vocabulary.merged or self.alone.issuperset(text):  # merging starts from single characters
                self.automaton.add_word(text, (score, len(text), i))
        self.automaton.make_automaton()
        self.merged = vocabulary.merged
        self.scores = {text: score for text, _, score in vocabulary.pieces if self.alone.issuperset(text)}
        self.may_follow = lru_cache(REMEMBERED_PAIRS)(self.stay_apart)
        self.byte_ids = vocabulary.byte_ids
        self.byte_score = min(score for _, _, score in vocabulary.pieces) - BYTE_PENALTY
        self.texts = {i: text.encode() for text, i, _ in vocabulary.pieces}
        self.texts |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        # No piece crosses these borders, so the best path of a text is made of the best paths of its words.
        self.words = re.compile(r"\n| *[^ \n]+| +").findall if vocabulary.by_words else lambda text: [text]
        self.known: dict[str, list[int]] = {}

    def merge(self, text: str) -> list[str]:
        """A short text after merging neighbours as long as a piece results, the best and then the first pair first."""
        score = lambda at: self.scores.get(parts[at] + parts[at + 1], NEVER)
        parts = list(text)
        joined = [score(at) for at in range(len(parts) - 1)]
        while joined and (best := max(joined)) > NEVER:
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            for side in range(max(at - 1, 0), min(at + 1, len(joined))):
                joined[side] = score(side)
        return parts

    def stay_apart(self, before: int, piece: int) -> bool:
        """Whether merging leaves two neighbouring pieces as they are; -1 before stands for bytes or the start."""
        parts = [self.texts[i].decode() for i in (before, piece) if i >= 0]
        return self.merge("".join(parts)) == parts

    def best_path(self, text: str) -> list[int]:
        """Ids of the pieces with the highest total score; of equal paths, the first found.

        With merged pieces, only paths count whose neighbours stay apart.
        """
        # best[i]: of the text up to character i. Its last entry, which index -1 reads, stands for the start.
        best, last = [float("-inf")] * len(text) + [0.0], [(0, -1)] * len(text)
        if self.merged:
            last[:-1] = [(0 if character in self.alone else 1, -1) for character in text]
            for end, (_, length, i) in self.automaton.iter(text):
                if last[end][0] == 0 and self.may_follow(last[end - length][1], i):
                    last[end] = (length, i)
        elif self.alone.issuperset(text):  # a piece for every character: bytes are never better
            for end, (score, length, i) in self.automaton.iter(text):
                score += best[end - length]
                if score > best[end]:
                    best[end], last[end] = score, (length, i)
        else:
            ending = [[(self.byte_score, 1, -1)] for _ in text]
            for end, piece in self.automaton.iter(text):
                ending[end].append(piece)
            for end, pieces in enumerate(ending):
                for score, length, i in pieces:
                    if score + best[end - length] > best[end]:
                        best[end], last[end] = score + best[end - length], (length, i)
        ids, at = [], len(text) - 1
        while at >= 0:
            length, i = last[at]
            ids += [i] if i >= 0 else [self.byte_ids[b] for b in reversed(text[at].encode("utf-8", "surrogatepass"))]
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, read with one space in front; none for an empty text."""
        ids: list[int] = []
        for word in self.words(f" {text}") if text else ():
            found = self.known.get(word)
            if found is None:
                found = self.best_path(word)
                if len(self.known) < REMEMBERED_WORDS and len(word) < 50:
                    self.known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text whose encoding is ``ids``."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def encode_texts(docs: DataFrame, vocabulary: Pieces) -> DataFrame:
    """``doc_id``, the piece ids of the whole text, their number, and whether they decode to the text.

    A null text has null ids, zero pieces and counts as restored; an empty one has no ids.
    Repeated rows are encoded alike; other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = part["text"].to_pylist()
                ids = [None if t is None else encoder.encode(t) for t in texts]
                same = [t is None or encoder.decode(i) == t for t, i in zip(texts, ids)]
                sizes = pa.array([len(i or ()) for i in ids], pa.int64())
                columns = [part["doc_id"], pa.array(ids, pa.list_(pa.int32())), sizes, pa.array(same, pa.bool_())]
                yield pa.record_batch(columns, ["doc_id", "piece_ids", "n_pieces", "restored"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, piece_ids array<int>, n_pieces long, restored boolean")


def decode_texts(encoded: DataFrame, vocabulary: Pieces) -> DataFrame:
    """``doc_id`` and the text of each row of piece ids; null ids give a null text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = [None if i is None else encoder.decode(i) for i in batch["piece_ids"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, f"doc_id {id_type}, text string")


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every landed document."""
    return encode_texts(landed(spark, data_dir, "documents"), read_pieces(default_model()))
