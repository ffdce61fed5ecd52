"""Token files and piece ids against the public libraries and exact round trips."""

import random
import zlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm import pieces, tokenfiles


def test_token_files_match_the_library(corpus, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    want, start = [], 0
    for row in sorted(corpus.collect(), key=lambda r: r.doc_id):
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    marked = corpus.where("doc_id = 6").selectExpr("99L AS doc_id", "'end<|endoftext|> of it' AS text")
    ids = [*library.encode("end<|endoftext|> of it", add_special_tokens=False).ids, 2]
    assert 50256 in ids
    want.append((99, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    got = tokenfiles.token_file_index(corpus.select("doc_id", "text").unionByName(marked), path).collect()
    assert sorted(map(tuple, got)) == want


def test_words_encode_as_in_their_text(vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    pieces_of_text = ["a", "'s", " ", "  ", "\n", "\t", "\r\n", "12", "é", "\u00a0", "\u3000", "\x1c", "\x85", "<|endoftext|>", "語", "--", "Ġ", "😀"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(pieces_of_text, k=draw.randrange(12))) for _ in range(3000)] + [" ", ""]
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert tokenfiles.WordEncoder(path).encode(texts) == want


def test_blocks_keep_wide_ids_and_missing_names():
    ids = [np.array([70_001, 7, 7, 300], "<u4"), np.arange(70_000, dtype="<u4"), np.array([], "<u4")]
    found = list(tokenfiles.unpack(tokenfiles.pack([5, None, -1], ids) + b"\n" + tokenfiles.pack([6], ids[:1]) + b"\n"))
    assert [d for d, _ in found] == [5, None, -1, 6]
    assert all(np.array_equal(a, b) for (_, a), b in zip(found, [*ids, ids[0]]))


def test_empty_tables(nothing, vocabularies):
    assert tokenfiles.token_file_index(nothing, f"{vocabularies}/byte_bpe_50k.json").count() == 0
    assert pieces.encode_documents(nothing, f"{vocabularies}/piece_bpe_32k.model").count() == 0


def test_pieces_round_trip(corpus, vocabularies):
    path = f"{vocabularies}/piece_bpe_32k.model"
    coded = pieces.encode_documents(corpus, path)
    assert all(r.restored for r in coded.collect())
    texts = {r.doc_id: (r.text or "").replace("▁", " ") for r in corpus.collect()}
    assert {r.doc_id: r.text for r in pieces.decode_documents(coded, path).collect()} == texts


def test_viterbi_finds_the_best_segmentation(vocabularies):
    vocabulary = pieces.load_pieces(f"{vocabularies}/piece_bpe_32k.model")
    viterbi = pieces.WordViterbi(vocabulary)

    def best(word):  # all segmentations
        if not word:
            return 0.0
        heads = [(vocabulary.scores.get(word[:n], viterbi.unknown if n == 1 else None), n) for n in range(1, len(word) + 1)]
        return max(s + best(word[n:]) for s, n in heads if s is not None)

    names = vocabulary.names
    for word in ["▁the", "▁then", "▁thenable", "▁quixotic", "▁aaaa", "▁zzqx"]:
        ids = viterbi.encode([word[1:]])[0].tolist()
        assert abs(sum(vocabulary.scores[names[i]] for i in ids) - best(word)) < 1e-9


def test_pieces_decode_as_the_library_does(vocabularies):
    path = f"{vocabularies}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["The quick brown fox", "  two  spaces ", "é\n①", ""]
    assert [library.decode(x.tolist()) for x in pieces.WordViterbi(pieces.load_pieces(path)).encode(texts)] == texts


def test_every_id_is_spelled_in_bytes():
    made_up = pieces.Pieces({"▁ab": 256, "c": 257}, {"▁ab": -1.0, "c": -2.0}, list(range(256)))
    assert pieces.decode_ids([256, 257, 0xC3, 0xA9, 0xFF], made_up.spelled) == "abcé�"
