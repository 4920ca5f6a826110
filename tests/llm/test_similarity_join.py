"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from stayframe.llm import similarity_join
from stayframe.llm.similarity_join import choose_bands, similar_documents

SCHEMA = "doc_id long, text string, id string"


def sequences(text: str | None) -> set[tuple[str, ...]]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[A-Za-z0-9\u0080-\U0010ffff]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: sequences(t) for i, t in texts.items()}
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    result = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        result[i] = (min(seen), len(links[i]))
    return result


@pytest.mark.parametrize("block", [similarity_join.BLOCK, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    rng = random.Random(8)
    some = lambda n: [f"w{rng.randint(0, 500)}" for _ in range(n)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "?!", 3: "one two", 4: "One, TWO", 5: "two one", 6: " ".join(some(5000))}
    for _ in range(25):
        base = some(rng.choice([30, 80, 200]))
        for _ in range(rng.choice([1, 2, 3, 40])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                words[rng.randrange(len(words))] = "new"
            texts[rng.randint(10, 10**6)] = " ".join(words)
    docs = spark.createDataFrame([(i, t, "") for i, t in texts.items()] + [(3, "one two", ""), (None, "one two", "")], SCHEMA)
    rows = similar_documents(docs, recall=0.9999999).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == expected(texts)


def test_bands_and_empty_table(spark):
    bands, rows = choose_bands(0.8, 0.9995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9995 and bands * rows <= similarity_join.MAX_HASHES
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
