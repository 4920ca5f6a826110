"""BPE encoding, decoding and edited token counts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stayframe.llm import bpe
from stayframe.llm.byte_bpe import ByteBpe, PieceCache
from stayframe.llm.lexicon import Lexicon, compile_lexicon
from stayframe.llm.token_counts import PieceTree, count_tokens_with_edits

PARTS = ["a", "the", " the", " ", "  ", "\n", "\t", "'", "'s", "'re", "l", "1", "23", "²", "é", "Ж", "日本", "!", "?!", "\x1c",
         " ", "🙂", "<|endoftext|>", "<|endof", "text|>", "ing", "tion"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def made_up(rng: random.Random, most: int) -> str:
    return "".join(rng.choice(PARTS) for _ in range(rng.randint(0, most)))


def test_round_trip_equals_library(spark, library):
    rng = random.Random(3)
    texts = [made_up(rng, 60) for _ in range(300)]
    texts += [None, "", "ab" * 4000 + "é" * 3000, " " * 5000, "the cat " * 3000, "same", "same"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, tokens long")
    rows = bpe.decode(bpe.encode(docs)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row.tokens) // 4}I", row.tokens)) == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(empty)).count() == 0


def test_lexicon_finds_exactly_its_words():
    rng = random.Random(5)
    words = {"".join(rng.choice("abé ") for _ in range(rng.randint(1, 7))) for _ in range(400)}
    ids = {w: struct.pack("<2I", i, i * 7) for i, w in enumerate(sorted(words))}
    lexicon = Lexicon(compile_lexicon(ids))
    assert all(lexicon.get(w) == found for w, found in ids.items())
    others = {w[:-1] for w in words} | {w + "a" for w in words} | {"", "q"}
    assert all(lexicon.get(w) is None for w in others - words)
    assert Lexicon(compile_lexicon({})).get("a") is None


def test_edited_trees_equal_full_recounts(library):
    vocabulary = ByteBpe(bpe.read_vocabulary())
    ids = PieceCache(vocabulary.merge)
    rng = random.Random(9)
    for _ in range(150):
        text = made_up(rng, 80)
        tree = PieceTree(text, vocabulary, ids)
        for _ in range(12):
            start, length, new = rng.randint(0, len(text)), rng.choice([0, 0, 1, 2, 5, 30]), made_up(rng, 4)
            tree.replace(start, length, new)
            text = text[:start] + new + text[start + length:]
            assert tree.text == text
            assert tree.tokens == len(library.encode(text, add_special_tokens=False).ids)


def test_edits_read_little_of_a_long_text(spark, library):
    text = "some words and more " * 5000
    docs = spark.createDataFrame([(1, text), (2, None), (None, "")], "doc_id long, text string")
    edits = F.from_json(
        F.lit('[{"start": 50000, "length": 3, "new": "new words"}, {"start": -5, "new": "Start "}]'),
        "array<struct<start: int, length: int, new: string>>")
    rows = {r.doc_id: r for r in count_tokens_with_edits(docs.withColumn("edits", edits)).collect()}
    edited = "Start " + text[:50_000] + "new words" + text[50_003:]
    assert rows[1].n_tokens_edited == len(library.encode(edited).ids)
    assert rows[1].n_tokens == len(library.encode(text).ids) and 0 < rows[1].n_chars_read < 300
    assert rows[2].n_tokens == 0 and rows[2].n_tokens_edited == len(library.encode("Start new words").ids)


def test_pipeline_decodes_what_it_encodes(spark):
    texts = ["the cat", "é 日本\n", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}
