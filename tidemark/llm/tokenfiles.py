"""Token ids of a corpus in compact binary files, and back.

Documents are encoded with a ``tokenizers`` vocabulary file, closed with an end
id, and written in ascending doc_id order. Every file is a sequence of blocks
followed by a line feed each; a block holds, little-endian:

    uint32 x 4        documents, tokens, ranked ids, data bytes
    int64  per doc    doc_id
    uint8  per doc    1 if the doc_id is NULL
    uint32 per doc    tokens of the document
    uint32 per rank   the token id of each rank, the most frequent id first
    uint8  per 4 ids  control byte: two bits an id, its length in bytes less one
    data              the ranks in 1 to 4 bytes each

Frequent ids have small ranks and so take one byte. Blocks and files carry their
own ranks, so each can be read alone, and a lost task rewrites only its file.
Control bytes stand apart from the data, so a block decodes with table lookups.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.wordcache import WordCache
from tidemark.sources.tables import run_folder, written

JOB = "tokens"
END_ID = 2
BLOCK_TOKENS = 1 << 21
LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)
FILLED = np.arange(4) < LENGTHS[:, :, None]  # which of an id's four bytes a control byte says are stored
LOOSE_SPACE = re.compile(r" (?!\S)")
WORD_SPACE = re.compile(r" (?=\S)")
SPACE_PIECE = "Ġ"  # how byte-level vocabularies write a space


class WordEncoder:
    """Encodes texts through a bounded cache of their words.

    A byte-level vocabulary never joins characters across a space that a word
    follows, so words encode alone, with their space. The cache names a word
    without that space; the start of a text, which has none, is named with one.
    Texts that hold a token added to the vocabulary, such as ``<|endoftext|>``, are
    encoded whole, since the library cuts them there.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_word[[i for piece, i in self.tokenizer.get_vocab().items() if piece.startswith(SPACE_PIECE)]] = True
        self.words = WordCache(self._word_ids)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Words without inner spaces are encoded many at a time and parted where an id begins with a space."""
        found = {w: self._ids([w[1:] if w[0] == " " else " " + w])[0].tobytes() for w in words if " " in w}
        plain = [w for w in words if " " not in w]
        for at in range(0, len(plain), 10_000):
            some = plain[at : at + 10_000]
            ids = np.concatenate(self._ids([" " + " ".join(some[i : i + 50]) for i in range(0, len(some), 50)]))
            starts, data = (4 * np.flatnonzero(self.opens_word[ids])).tolist(), ids.tobytes()
            found.update(zip(some, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])), strict=True))
        return [found[w] for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian uint32."""
        split, whole = [], {i: self._ids([t])[0].tobytes() for i, t in enumerate(texts) if self.added.search(t)}
        for i, text in enumerate(texts):
            if i in whole:
                split.append([])
                continue
            words = WORD_SPACE.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
            words[0] = " " + words[0]
            split.append(words)
        return [whole.get(i, code) for i, code in enumerate(self.words.codes(split))]


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process, kept from task to task."""
    return WordEncoder(tokenizer_file)


def pack(doc_ids: list[int | None], encoded: list[np.ndarray]) -> bytes:
    """One block of documents."""
    ids = np.concatenate(encoded)
    count = np.bincount(ids)
    order = np.argsort(-count, kind="stable")[: np.count_nonzero(count)]
    rank = np.zeros(len(count), "<u4")
    rank[order] = np.arange(len(order))
    ranks = rank[ids]
    size = (1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).astype(np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    codes = np.concatenate((size - 1, np.zeros(-len(ids) % 4, np.uint8))).reshape(-1, 4)
    control = (codes << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return b"".join([
        np.array([len(doc_ids), len(ids), len(order), len(data)], "<u4").tobytes(),
        np.array([d if d is not None else 0 for d in doc_ids], "<i8").tobytes(),
        bytes(d is None for d in doc_ids),
        np.array([len(e) for e in encoded], "<u4").tobytes(),
        order.astype("<u4").tobytes(), control.tobytes(), data.tobytes(),
    ])


def unpack(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of every document of a file, in file order."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        at += n * np.dtype(kind).itemsize
        return np.frombuffer(content, kind, n, at - n * np.dtype(kind).itemsize)

    while at < len(content):
        n_docs, n_ids, n_ranks, n_data = take("<u4", 4).tolist()
        doc_ids, missing, counts = take("<i8", n_docs), take("u1", n_docs), take("<u4", n_docs)
        table, control, data = take("<u4", n_ranks), take("u1", -(-n_ids // 4)), take("u1", n_data)
        at += 1
        ranks = np.zeros((n_ids, 4), np.uint8)
        ranks[FILLED[control].reshape(-1, 4)[:n_ids]] = data
        ids = table[ranks.view("<u4").ravel()]
        for d, gone, part in zip(doc_ids.tolist(), missing, np.split(ids, np.cumsum(counts)[:-1])):
            yield (None if gone else d), part


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Write ``docs`` (doc_id, text) to a new ``folder``. A NULL text is empty; NULL doc_ids come first."""
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, doc_ids, encoded, size = word_encoder(tokenizer_file), [], [], 0
        for pdf in batches:
            for at in range(0, len(pdf), 500):
                part = pdf.iloc[at : at + 500]
                new = [np.frombuffer(x + end, "<u4") for x in encoder.encode(part["text"].tolist())]
                doc_ids += [None if pd.isna(d) else int(d) for d in part["doc_id"]]
                encoded += new
                size += sum(map(len, new))
                if size >= BLOCK_TOKENS:
                    yield pd.DataFrame({"block": [pack(doc_ids, encoded)]})
                    doc_ids, encoded, size = [], [], 0
        if doc_ids:
            yield pd.DataFrame({"block": [pack(doc_ids, encoded)]})

    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInPandas(blocks, "block binary")
        .select(F.col("block").cast("string")).write.text(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in ``folder``.

    ``start`` counts the ids of all documents before it; the checksum covers the
    document's ids as little-endian uint32.
    """

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows, before = [], 0
                for doc_id, ids in unpack(content):
                    rows.append((path, doc_id, before, len(ids), zlib.crc32(ids.tobytes())))
                    before += len(ids)
                out = pd.DataFrame(rows, columns=["path", "doc_id", "before", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    rows = written(files.mapInPandas(decoded, "path string, doc_id long, before long, n_tokens long, ids_crc32 long"), JOB)
    # One row a file goes through a single task here, never documents.
    totals = rows.groupBy("path").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(starts, "path").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` to token files in this run's shared folder and read them back."""
    folder = run_folder(docs.sparkSession, JOB)
    write_token_files(docs, tokenizer_file, folder)
    return read_token_files(docs.sparkSession, folder)
