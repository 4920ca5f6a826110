"""Repeated passages against a direct count of all windows."""

from __future__ import annotations

import random
import re

import pytest

from stayframe.llm import substring_dedup

SCHEMA = "doc_id long, text string, id string"


def expected(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first: dict[tuple[str, ...], int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    result = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at:at + window])] < i:
                gone.update(range(at, at + window))
        kept = [w for at, w in enumerate(own) if at not in gone]
        result[i] = (len(own), len(gone), " ".join(kept))
    return result


def made_up_texts(rng: random.Random) -> dict[int, str | None]:
    """Random words with shared passages, copies, periodic and odd texts."""
    vocabulary = ["a", "b", "the", "é", "x,", " ", "zz"] + [f"w{i}" for i in range(40)]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passages = [some(n) for n in (16, 20, 30, 45, 60)]
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "a " * 300, 5: "\n".join(["a"] * 120), 6: "a b " * 90}
    for i in range(7, 60):
        parts = [some(rng.randint(0, 40)) if rng.random() < 0.6 else rng.choice(passages) for _ in range(rng.randint(1, 6))]
        texts[i * 3 % 181] = rng.choice([" ", "\n", "  ", "\t \v"]).join(parts)
    texts[500] = texts[501] = texts[60 % 181] = some(3000) + " " + passages[4]
    return texts


@pytest.mark.parametrize("common_share", [substring_dedup.COMMON_SHARE, 1e-3])
def test_matches_direct_count(spark, monkeypatch, common_share):
    monkeypatch.setattr(substring_dedup, "COMMON_SHARE", common_share)
    texts = made_up_texts(random.Random(7))
    rows = [(i, t, "other") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = substring_dedup.remove_repeated_passages(docs, window=16)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in out.collect()}
    assert found == expected(texts, 16)


def test_empty_table_and_repeated_rows(spark):
    assert substring_dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, ""), (1, text, ""), (2, text, ""), (None, text, "")], SCHEMA)
    rows = substring_dedup.remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_removed) for r in rows] == [(1, 0), (1, 0), (2, 80)]
