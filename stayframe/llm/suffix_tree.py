"""Log-probabilities of texts under a probabilistic suffix tree over words.

The tree's states are contexts: sequences of up to a few words. What may follow a text
so far is told by the longest context that it ends with. A state's distribution is that
of its parent (the context without its first word) with the words that follow it often
put right, and a state is kept only if that makes a notable difference. The root is the
distribution of single words, with a little left for words never seen.

Only sequences that make up a given share of all words take part. Their number is
bounded by that share, so the tree can be broadcast; a sequence can only be frequent if
both sequences that are one word shorter are, so each pass over the corpus counts few
candidates. Counts of all other words stay in a table, which meets the texts in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.llm.words import SPACED, chunks, find_words, mix
from stayframe.plans.storage import materialize

# Stands for the end of a text, which counts as a word.
END = np.uint64(0xE4D)
# Added to the count of every word, and given to all unknown words together.
ADDED = 0.1
# Words that a task counts at once.
COUNTED_TOGETHER = 1 << 21


class Settings(NamedTuple):
    """A frequent sequence makes up a ``share`` of all words and occurs ``least`` times."""

    longest: int = 2  # words in a context
    share: float = 5e-7
    least: int = 3
    discount: float = 0.6  # taken from each frequent count, for what wasn't seen after a context
    divergence: float = 0.01  # in nats, between a state and its parent


class Frequent:
    """Frequent sequences of one length, numbered in the order of their mixed keys.

    The key of a word is its hash. A longer sequence's key has the numbers of its first
    and its last words as a sequence that is one word shorter.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(mix(keys))
        self.keys, self.counts = keys[order], counts[order]
        self._mixed = mix(self.keys)
        self._shift = np.uint64(64 - max(8, len(keys).bit_length() + 2))
        self._used = np.zeros(1 << int(np.uint64(64) - self._shift), bool)
        self._used[self._mixed >> self._shift] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, or -1."""
        mixed, found = mix(keys), np.full(len(keys), -1, np.int64)
        if len(self.keys):
            likely = np.flatnonzero(self._used[mixed >> self._shift])
            at = np.minimum(np.searchsorted(self._mixed, mixed[likely]), len(self.keys) - 1)
            hit = self._mixed[at] == mixed[likely]
            found[likely[hit]] = at[hit]
        return found


class Level(NamedTuple):
    """What contexts of one length change: ``kept`` of the parent's probabilities, and ``own``
    for each frequent sequence of such a context and a word."""

    kept: np.ndarray
    own: np.ndarray


class Tree(NamedTuple):
    """A fitted model. ``words`` has the count ``n`` of every word by its hash."""

    frequent: list[Frequent]
    levels: list[Level]
    total: int
    distinct: int
    words: DataFrame

    @property
    def mass(self) -> float:
        return self.total + ADDED * (self.distinct + 1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with an end after each text, and the text of each."""
    found = find_words(texts, SPACED, lower=True)
    sizes = np.diff(found.first) + 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    tokens = np.full(len(text), END)
    inner = np.ones(len(text), bool)
    inner[np.cumsum(sizes) - 1] = False
    tokens[inner] = found.hashes()
    return tokens, text


def _longer(numbers: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences end whose two parts, one word shorter, have numbers; and their keys."""
    ends = 1 + np.flatnonzero((numbers[1:] >= 0) & (numbers[:-1] >= 0) & (text[1:] == text[:-1]))
    return ends, (numbers[ends - 1] << 32 | numbers[ends]).astype(np.uint64)


def _numbers(frequent: list[Frequent], tokens: np.ndarray, text: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, the number of the frequent sequence that ends at each place, or -1."""
    numbers = frequent[0].find(tokens)
    yield numbers
    for longer in frequent[1:]:
        ends, keys = _longer(numbers, text)
        # A sequence must not begin in an earlier text: its first part would end there.
        numbers = np.full(len(tokens), -1, np.int64)
        numbers[ends] = longer.find(keys)
        yield numbers


def _count(texts: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """How often each of the ``keys`` of all texts' words occurs: rows (key, n)."""
    def tally(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in chunks(batch, "text"):
                held.append(keys(*_tokens(part.column("text"))))
                if sum(map(len, held)) >= COUNTED_TOGETHER:
                    yield tally(held)
                    held = []
        if held:
            yield tally(held)

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _level(shorter: Frequent, longer: Frequent, before: np.ndarray, settings: Settings) -> tuple[Level, np.ndarray]:
    """States whose contexts are the sequences ``shorter``, and the probability of the last word
    of each of the ``longer`` ones. ``before`` has those of the shorter ones, in their parents."""
    context, parent = (longer.keys >> np.uint64(32)).astype(np.int64), (longer.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    own = (longer.counts - settings.discount) / shorter.counts[context]
    total = lambda values: np.bincount(context, values, len(shorter.counts))
    kept = np.maximum(1 - total(own), 1e-12)
    probability = own + kept[context] * before[parent]
    divergence = total(probability * np.log(probability / before[parent])) + (1 - total(probability)) * np.log(kept)
    chosen = divergence >= settings.divergence
    kept, own = np.where(chosen, kept, 1.0), np.where(chosen[context], own, 0.0)
    return Level(kept, own), own + kept[context] * before[parent]


def fit(documents: DataFrame, text_col: str = "text", settings: Settings = Settings()) -> Tree:
    """The suffix tree of all texts.

    Words are parted by ASCII white space, without regard to the case of A-Z, and the end
    of a text counts as one more. Null texts are empty. Without any text every word is unknown.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(text_col).alias("text"))
    words = materialize(_count(texts, lambda tokens, text: tokens), "word-counts")
    sizes = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(settings.least, settings.share * sizes[0])

    def chosen(counts: DataFrame) -> Frequent:
        # At most 1 / share rows, as their counts add up to no more than all words.
        found = counts.where(F.col("n") >= least).toArrow()
        return Frequent(found.column("key").to_numpy().view(np.uint64), found.column("n").to_numpy())

    frequent, levels = [chosen(words)], []
    before = (frequent[0].counts + ADDED) / (sizes[0] + ADDED * (sizes[1] + 1))
    for _ in range(settings.longest):
        shared = spark.sparkContext.broadcast(frequent)

        def candidates(tokens: np.ndarray, text: np.ndarray, shared=shared) -> np.ndarray:
            *_, numbers = _numbers(shared.value, tokens, text)
            return _longer(numbers, text)[1]

        frequent = [*frequent, chosen(_count(texts, candidates))]
        level, before = _level(frequent[-2], frequent[-1], before, settings)
        levels.append(level)
    return Tree(frequent, levels, sizes[0], sizes[1], words)


def score(documents: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text, end included: by single words
    alone, and by the tree. ``n_known`` is the number of tokens that the tree's texts have.
    Null texts are empty. All rows are scored, repeated ones and those without id
    too, and other columns are left out.
    """
    fitted = documents.sparkSession.sparkContext.broadcast((tree.frequent, tree.levels, tree.mass))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, levels, mass = fitted.value
        single = (frequent[0].counts + ADDED) / mass
        for batch in batches:
            for part in chunks(batch, "text"):
                tokens, text = _tokens(part.column("text"))
                found = _numbers(frequent, tokens, text)
                numbers = next(found)
                known = numbers >= 0
                # The probability of a word that isn't frequent comes as a factor, from its count.
                base = np.ones(len(tokens))
                base[known] = single[numbers[known]]
                probability = base.copy()
                for level, longer in zip(levels, found, strict=True):
                    after = 1 + np.flatnonzero((numbers[:-1] >= 0) & (text[1:] == text[:-1]))
                    probability[after] *= level.kept[numbers[after - 1]]
                    seen = np.flatnonzero(longer >= 0)
                    probability[seen] += level.own[longer[seen]]
                    numbers = longer
                total = lambda values: np.bincount(text, values, part.num_rows)
                n = np.bincount(text, minlength=part.num_rows)
                rare = np.flatnonzero(~known)
                ends = np.searchsorted(text[rare], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n), pa.array(total(known).astype(np.int64)), pa.array(total(np.log10(base))),
                     pa.array(total(np.log10(probability))), pa.ListArray.from_arrays(ends, pa.array(tokens[rare].view(np.int64)))],
                    ["id", "n_tokens", "n_known", "base_score", "score", "rare"])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    partly = materialize(
        texts.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    count = F.coalesce("n", F.lit(0))
    rest = (
        partly.select("row", F.explode("rare").alias("key")).join(tree.words, "key", "left").groupBy("row")
        .agg(F.count("n").alias("known"), F.sum(F.log10((count + ADDED) / tree.mass)).alias("rest")))
    more = lambda c, by: (F.col(c) + F.coalesce(by, F.lit(0))).alias(c)
    return partly.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", more("n_known", "known"), more("base_score", "rest"), more("score", "rest"))
