"""A text classifier on learned subword embeddings.

A text is the mean of the vectors of its words, of its pairs of neighbouring words and
of the sequences of 3 and 4 bytes in words, white space at their edges included. A
pair is hashed by the difference of its words, so all words that are said twice in a
row share one vector. Vectors lie in a hashed table and are
learned together with a softmax layer by stochastic gradient descent. As the layer is
linear, scoring needs one number per table row: its part in the odds of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stayframe.llm.words import SPACED, chunks, find_words

# Features take about a hundred times the bytes of their texts, so few texts are held at once.
CHUNK_BYTES = 1 << 18
TABLE_BITS = 18
_DROPPED = 1 << TABLE_BITS  # stands for byte sequences across words; its weight stays 0


class Training(NamedTuple):
    """Settings of the fit. ``max_documents`` bounds the labelled texts that it reads, and
    ``max_features`` what it takes from each: the most frequent features of a long text."""

    max_documents: int = 4000
    max_features: int = 512
    dimensions: int = 8
    epochs: int = 5
    rate: float = 0.5
    seed: int = 1


def _hashed(codes: np.ndarray, salt: int) -> np.ndarray:
    mixed = (codes ^ np.uint32(salt)) * np.uint32(0x9E3779B1)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - TABLE_BITS)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all texts' features, and the text that each belongs to."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), "", " ")
    found = find_words(padded, SPACED)
    data, n = found.data, len(found.data)
    words = (found.hashes() >> np.uint64(32)).astype(np.uint32)
    word_text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    pairs = np.where(word_text[1:] == word_text[:-1], _hashed(words[1:] - words[:-1], 2), _DROPPED)
    rows, texts_of = [_hashed(words, 1), pairs], [word_text, word_text[1:]]
    if n >= 4:
        lengths = pc.binary_length(padded).to_numpy()
        text = np.repeat(np.arange(len(texts)), lengths)
        inner = SPACED[data]
        pairs = data[:-1].astype(np.uint32) << np.uint32(8) | data[1:]
        for size, codes in ((3, pairs[:-1] << np.uint32(8) | data[2:]), (4, pairs[:-2] << np.uint32(16) | pairs[2:])):
            whole = inner[1:n - size + 2].copy()
            for at in range(2, size - 1):
                whole &= inner[at:n - size + 1 + at]
            rows.append(np.where(whole, _hashed(codes, size), _DROPPED))
            texts_of.append(text[:n - size + 1])
    return np.concatenate(rows), np.concatenate(texts_of)


def _training_rows(max_features: int):
    """The most frequent features of each text and how often it has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                rows, text = _features(part.column("text"))
                kept = rows != _DROPPED
                keys, counts = np.unique(text[kept].astype(np.int64) << TABLE_BITS | rows[kept], return_counts=True)
                owner = keys >> TABLE_BITS
                order = np.lexsort((-counts, owner))
                begin = np.searchsorted(owner, np.arange(part.num_rows + 1))
                rank = np.arange(len(keys)) - begin[owner]
                chosen = np.sort(order[rank < max_features])
                ends = np.searchsorted(owner[chosen], np.arange(part.num_rows + 1)).astype(np.int32)
                features = pa.array((keys[chosen] & (_DROPPED - 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), pa.ListArray.from_arrays(ends, features),
                     pa.ListArray.from_arrays(ends, pa.array(counts[chosen].astype(np.int32)))],
                    ["id", "label", "features", "counts"])
    return run


def fit(
    labels: DataFrame, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    training: Training = Training(),
) -> np.ndarray:
    """Weight of each table row for label 1, learned from ``labels`` (id, label 0 or 1).

    Of more than ``training.max_documents`` labels, those with the smallest hashes of
    their ids are used, which bounds what is broadcast and what reaches the driver.
    Without texts of both labels all weights are 0.
    """
    named = labels.select(F.col(id_col).alias("id"), "label")
    chosen = named.orderBy(F.xxhash64("id"), "id").limit(training.max_documents)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").mapInArrow(
        _training_rows(training.max_features), "id long, label int, features array<int>, counts array<int>").toArrow().sort_by("id")
    weights = np.zeros(_DROPPED + 1, np.float32)
    labels = examples.column("label").to_numpy()
    if len(set(labels.tolist())) < 2:
        return weights
    features = [np.asarray(f.values) for f in examples.column("features")]
    shares = [np.asarray(c.values) for c in examples.column("counts")]
    shares = [(c / max(c.sum(), 1)).astype(np.float32) for c in shares]

    rng = np.random.default_rng(training.seed)
    table = rng.uniform(-1, 1, (_DROPPED, training.dimensions)).astype(np.float32) / training.dimensions
    layer = np.zeros((training.dimensions, 2), np.float32)
    steps = training.epochs * len(labels)
    for step in range(steps):
        if step % len(labels) == 0:
            order = rng.permutation(len(labels))
        i = order[step % len(labels)]
        rate = np.float32(training.rate * (1 - step / steps))
        rows = table[features[i]]
        mean = shares[i] @ rows
        odds = np.exp(mean @ layer - (mean @ layer).max())
        error = odds / odds.sum()
        error[labels[i]] -= 1
        back = layer @ error
        layer -= rate * np.outer(mean, error)
        # Each feature gets its share of the error, as in the mean.
        table[features[i]] = rows - (rate * len(rows) * shares[i])[:, None] * back / np.sqrt(len(rows))
    weights[:-1] = table @ (layer[:, 1] - layer[:, 0])
    return weights


def score(
    documents: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``columns`` of ``documents`` (all by default) and the probability of label 1.

    The score comes from the whole text alone. Null, empty and blank texts have no
    features and score 0.5. All rows are returned, and a column that is already named
    ``score_col`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    kept = [c for c in (documents.columns if columns is None else columns) if c != score_col]
    rows = documents.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for part in chunks(batch, "text", CHUNK_BYTES):
                rows, text = _features(part.column("text"))
                total = np.bincount(text, weights[rows], part.num_rows)
                count = np.bincount(text, rows != _DROPPED, part.num_rows)
                scores = 1 / (1 + np.exp(-total / np.maximum(count, 1)))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(scores, pa.float64())], ["row", "score"])

    scored = rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", DoubleType())]))
    return scored.select(*[F.col("row")[c].alias(c) for c in kept], F.col("score").alias(score_col))
