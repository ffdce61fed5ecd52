"""SentencePiece ids of texts by Viterbi search over shared word beginnings.

Spaces become the mark "▁", and a mark opens a word; no piece of the vocabulary
crosses into the next word, so the best segmentation of a text joins those of
its words. The distinct words of a batch are visited in sorted order, which is
a depth-first walk of their trie: the best score of every common beginning is
computed once and reused by all words that share it.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordcache import WordCache

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
ROWS = 200  # documents that are coded at once
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: id and score of each piece, and the ids of the 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]

    @property
    def names(self) -> dict[int, str]:
        return {i: p for p, i in self.ids.items()}

    @property
    def spelled(self) -> dict[int, bytes]:
        """The UTF-8 bytes that each id stands for."""
        return {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte pieces.

    A unigram model's scores are log-probabilities. A merge model only ranks its
    pieces; by Zipf's law the r-th most frequent piece then scores -log(r).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    byte_ids = [i for i in every if model.is_byte(i)]
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in plain]
    if all(s == int(s) for s in scores):
        scores = [-math.log(rank) for rank in range(2, len(plain) + 2)]
    names = [model.id_to_piece(i) for i in plain]
    return Pieces(dict(zip(names, plain)), dict(zip(names, scores)), byte_ids)


class WordViterbi:
    """Ids of marked words, with a bounded cache of words seen."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.words = pieces, WordCache(self._segment, 150_000)
        self.unknown = min(pieces.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Every ending of a piece, so that a search backwards knows when to stop.
        self.endings = {p[i:]: -math.inf for p in pieces.ids for i in range(len(p))} | pieces.scores

    def _segment(self, words: list[str]) -> list[bytes]:
        score, start, before, found = [0.0], [0], "", {}
        get, unknown = self.endings.get, self.unknown
        for word in sorted(words):
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del score[same + 1 :], start[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                best, at = score[end - 1] + unknown, end - 1
                for i in range(end - 1, -1, -1):
                    s = get(word[i:end])
                    if s is None:
                        break
                    if score[i] + s > best:
                        best, at = score[i] + s, i
                score.append(best)
                start.append(at)
            found[word], before = self._ids(word, start), word
        return [found[w] for w in words]

    def _ids(self, word: str, start: list[int]) -> bytes:
        parts, end = [], len(word)
        while end:
            parts.append(word[start[end] : end])
            end = start[end]
        ids: list[int] = []
        for part in reversed(parts):
            known = self.pieces.ids.get(part)
            ids += [known] if known is not None else [self.pieces.bytes[b] for b in part.encode("utf-8", "replace")]
        return array("i", ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        return [np.frombuffer(x, np.int32) for x in self.words.codes([marked_words(t or "") for t in texts])]


def marked_words(text: str) -> list[str]:
    """``text`` cut before every run of spaces, with spaces as marks and one mark put first."""
    if not text:
        return []
    if MARK in text or "  " in text or text[0] == " " or text[-1] == " ":
        return MARKED_WORD.findall(MARK + text.replace(" ", MARK))
    return [MARK + w for w in text.split(" ")]


def decode_ids(ids: list[int], spelled: dict[int, bytes]) -> str:
    """The text of ``ids``; byte pieces that form no character become U+FFFD."""
    return b"".join(map(spelled.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")[1:]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, restored) for every row of ``docs`` (doc_id, text).

    NULL and empty texts have no pieces. ``restored`` tells whether decoding the
    ids gives the text back; a "▁" of the original comes back as a space.
    """

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        viterbi = WordViterbi(load_pieces(model_file))
        spelled = viterbi.pieces.spelled
        for pdf in batches:
            for at in range(0, len(pdf), ROWS):
                part = pdf.iloc[at : at + ROWS]
                ids = viterbi.encode(part["text"].tolist())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].tolist(), "n_pieces": [len(x) for x in ids], "piece_ids": ids,
                    "restored": [decode_ids(x.tolist(), spelled) == t.replace(MARK, " ") for x, t in zip(ids, part["text"])],
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        coded, f"doc_id {kind}, n_pieces long, piece_ids array<int>, restored boolean"
    )


def decode_documents(coded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, piece_ids); NULL ids give a NULL text."""

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spelled = load_pieces(model_file).spelled
        for many in batches:
            yield pd.Series([None if x is None else decode_ids(x.tolist(), spelled) for x in many], dtype=object)

    return coded.select("doc_id", text_of(coded["piece_ids"]).alias("text"))
