"""Packing and merge-piece encoding against the tokenizer libraries on built texts."""

import os
import random
import zlib

import numpy as np
import pytest

from parkflow.llm import merge_pieces, packing


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with odd characters, special-token look-alikes, null, empty and long ones."""
    draw = random.Random(3)
    signs = [*" \n\t'sS.,!<|>▁é中😀ß0", "the", "ing", " a", "Word", "<|endoftext|>", "<s>", "\x00", "́"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 40))) for _ in range(300)]
    return list(enumerate([*texts, None, "", " ", "word " * 3000, "word " * 3000])) + [(None, "no id"), (7, "same id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, piece int")


def test_packing_covers_every_token_without_gaps(docs, rows, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, expected = Tokenizer.from_file(path), []
    for key, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(-1 if key is None else key, at // 512, at, len(ids[at : at + 512]), zlib.crc32(ids[at : at + 512])) for at in range(0, len(ids), 512)]
    with open(path, "rb") as file:
        found = packing.pack_documents(docs, file.read(), capacity=512, group_pieces=100).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 512
    assert len(sequences) <= packing.fewest_sequences(np.array([r.length for r in found]), 512) + 1


def test_no_piece_is_lost_when_the_rounds_run_out(spark, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(packing, "MAX_ROUNDS", 1)
    docs = spark.createDataFrame([(i, "word " * (60 + i % 7)) for i in range(400)], "doc_id long, text string")
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), "rb") as file:
        found = packing.pack_documents(docs, file.read(), capacity=100, group_pieces=20).collect()
    assert sorted(r.doc_id for r in found) == list(range(400))


def test_bound_is_never_above_a_packing():
    draw = np.random.default_rng(1)
    for _ in range(200):
        lengths = draw.integers(1, 101, draw.integers(1, 30))
        assert packing.fewest_sequences(lengths, 100) <= len(packing.best_fit_decreasing(lengths, 100)[2])
    assert packing.fewest_sequences(np.array([51] * 7), 100) == 7


def test_pieces_equal_the_library(docs, rows, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = file.read()
    found = merge_pieces.encode_and_decode(docs, model).collect()
    for (key, text), row in zip(rows, found, strict=True):
        ids = library.encode(text or "", add_eos=True)
        assert (row.doc_id, row.ids, row.decoded) == (key, ids, library.decode(ids))
    vocabulary = merge_pieces.MergeVocabulary(model)
    for word in ["thedouhe", "internationalization", "▁▁▁a", "中é"]:
        assert vocabulary.merge("▁" + word) == library.encode(word)


def test_merging_decides_and_is_checked(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        vocabulary = merge_pieces.MergeVocabulary(file.read())
    assert vocabulary.learn([" the"]) == [vocabulary.merge("▁the")]
    vocabulary.joins = {}
    with pytest.raises(ValueError, match="the"):
        vocabulary.learn([" the"])
