"""The suffix tree against one that counts with dictionaries, and the axioms of probability."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import isclose, log, log10

import pytest

from stayframe.llm.suffix_tree import Settings, fit, score

END = "\n"
SETTINGS = Settings(longest=2, share=0.01, least=3, discount=0.5, divergence=0.02)


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [END]


class ByHand:
    """Probability of a word after others, by looking sequences up one at a time."""

    def __init__(self, texts):
        tokens = [split(t) for t in texts]
        self.words = Counter(w for t in tokens for w in t)
        self.total = self.words.total()
        least = max(SETTINGS.least, SETTINGS.share * self.total)
        counts = Counter(tuple(t[i:i + n]) for t in tokens for n in (1, 2, 3) for i in range(len(t) - n + 1))
        self.counts = {g: n for g, n in counts.items() if n >= least}
        self.states = {}
        for size in (1, 2):
            contexts = {g[:-1] for g in self.counts if len(g) == size + 1}
            found = {c: self.state(c) for c in contexts}
            self.states |= {c: s for c, s in found.items() if s}

    def state(self, context):
        own = {g[-1]: (n - SETTINGS.discount) / self.counts[context] for g, n in self.counts.items() if g[:-1] == context}
        kept = 1 - sum(own.values())
        before = {w: self.after(context[1:], w) for w in own}
        now = {w: own[w] + kept * before[w] for w in own}
        divergence = sum(p * log(p / before[w]) for w, p in now.items()) + (1 - sum(now.values())) * log(kept)
        return (kept, own) if divergence >= SETTINGS.divergence else None

    def after(self, context, word):
        if not context:
            return (self.words[word] + 0.1) / (self.total + 0.1 * (len(self.words) + 1))
        shorter = self.after(context[1:], word)
        if context not in self.states:
            return shorter
        kept, own = self.states[context]
        return own.get(word, 0) + kept * shorter


@pytest.fixture(scope="module")
def texts():
    # Made up for the test: two vocabularies, each with phrases of its own.
    rng = random.Random(5)
    phrases = [["the old house", "of the", "house", "stood by the sea", "The", "sea"], ["das alte Haus", "an der", "Haus", "See", "der See", "ÄÖ"]]
    return [" ".join(rng.choices(phrases[i % 2], k=rng.randrange(1, 30))) + f" w{i}" for i in range(60)] + [None, "", " \t\r\n", "x " * 500]


def test_scores_equal_those_by_hand(spark, texts):
    model = ByHand(texts)
    assert any(len(c) == 2 for c in model.states) and any(len(c) == 1 for c in model.states)
    unseen = ["the old house of unknown words", "See der See an der w7 w8", " x", None]
    rows = [(i, t, 1.5) for i, t in enumerate(texts + unseen)] + [(0, texts[0], 2.5), (None, "the sea", 0.0)]
    tree = fit(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), settings=SETTINGS)
    found = score(spark.createDataFrame(rows, "doc_id int, text string, score double"), tree).collect()
    assert tree.total == model.total and len(found) == len(rows)
    text_of = {i: t for i, t, _ in rows}
    for row in found:
        tokens = split(text_of[row.doc_id])
        assert row.n_tokens == len(tokens) and row.n_known == sum(w in model.words for w in tokens)
        assert isclose(row.base_score, sum(log10(model.after((), w)) for w in tokens), rel_tol=1e-9)
        expected = sum(log10(model.after(tuple(tokens[max(0, i - 2):i]), w)) for i, w in enumerate(tokens))
        assert isclose(row.score, expected, rel_tol=1e-6)


def test_probabilities_add_up(texts):
    model = ByHand(texts)
    for context in [(), *model.states]:
        assert isclose(sum(model.after(context, w) for w in [*model.words, "never seen"]), 1, rel_tol=1e-9)


def test_unread_texts_are_likelier_than_by_single_words(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    tree = fit(documents.where("doc_id % 10 != 0"))
    base, total = score(documents.where("doc_id % 10 = 0"), tree).selectExpr("sum(base_score)", "sum(score)").first()
    assert total > 0.95 * base


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    tree = fit(empty)
    assert tree.total == 0 and score(empty, tree).count() == 0
    row = score(spark.createDataFrame([(1, "a b")], empty.schema), tree).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
