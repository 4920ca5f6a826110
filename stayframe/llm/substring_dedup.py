"""Remove passages that an earlier document already has, word for word.

Every run of ``window`` words is compared with every other one in the corpus. A
window belongs to the bucket of its minimiser: the smallest hash among its
sequences of SEED_WORDS words. Neighbouring windows mostly share it, so they
travel together as one piece (a super-k-mer) instead of one row per window:

1. Each text is cut into pieces. Of a piece only its minimiser, a hash of its
   words and its place are kept.
2. Equal pieces are matched by these hashes. Every copy but that of the smallest
   document id is a repeated passage as a whole.
3. Different pieces of one bucket may still share some windows. Only their first
   copies travel as packed strings to the bucket, where sorting the windows finds
   those that a smaller document id has too.
4. The word ranges found are gathered by document and cut from the text.

Word sequences that a large share of all windows contains would fill one bucket
with unrelated text around a popular passage. They are counted first and taken as
minimisers only where a window has no other. The windows left to them lie inside
the popular passage, are equal in all its copies and collapse in step 2. This
choice never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.llm.groups import whole_groups
from stayframe.llm.words import SPACED, Words, chunks, find_words, mix, span_hashes
from stayframe.plans.storage import materialize

SEED_WORDS = 8
# Sequences with a larger share of all positions are avoided as minimisers. At most
# 1 / COMMON_SHARE sequences can have it, which bounds the broadcast list.
COMMON_SHARE = 2e-5

_FACTOR = 0xA24BAED4963EE407
_PIECES = "id long, seed long, content long, first int, windows int"
_PACKED = "id long, seed long, first int, windows int, packed string"
_RANGES = "id long, first int, last int"


def _seeds(words: np.ndarray) -> np.ndarray:
    """Hash of the SEED_WORDS words from each position on (a power of two)."""
    seeds, step = words, 1
    while step < SEED_WORDS:
        seeds = seeds[:-step] * np.uint64(pow(_FACTOR, step, 1 << 64)) + seeds[step:]
        step *= 2
    return mix(seeds) >> np.uint64(1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:])


def _cut(found: Words, window: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of all texts: text number, minimiser, content hash, first word, windows."""
    n = len(found.starts)
    if n < window:
        return (np.zeros(0, np.int64),) * 5
    hashes = found.hashes()
    seeds = _seeds(hashes)
    if len(common):
        at = np.minimum(np.searchsorted(common, seeds), len(common) - 1)
        seeds |= (common[at] == seeds).astype(np.uint64) << np.uint64(63)
    least = _sliding_min(seeds, window - SEED_WORDS + 1)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    whole = text[:n - window + 1] == text[window - 1:]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (text[1:n - window + 1] != text[:n - window])
    begin = np.flatnonzero(new)
    # A piece ends where the next one begins or where its text has no further window.
    last_window = found.first[text[begin] + 1] - window
    end = np.minimum(np.append(begin[1:], n), last_window + 1)
    content = span_hashes(hashes, begin, end + window - 1)
    return (text[begin], least[begin].astype(np.int64), content.astype(np.int64),
            begin - found.first[text[begin]], end - begin)


def _frequent_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences frequent in some chunk; a share in the corpus is reached in a chunk too."""
    for batch in batches:
        for part in chunks(batch, "text"):
            found = find_words(part.column("text"), SPACED)
            if len(found.starts) < SEED_WORDS:
                continue
            ordered = np.sort(_seeds(found.hashes()))
            begin = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            counts = np.diff(np.append(begin, len(ordered)))
            often = counts >= max(2, COMMON_SHARE / 2 * len(ordered))
            seed = np.append(ordered[begin[often]].astype(np.int64), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed), pa.array(np.append(counts[often], len(ordered)))], ["seed", "n"])


def _common_seeds(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the sequences to avoid; row -1 carries the number of positions."""
    counts = materialize(
        texts.select("text").mapInArrow(_frequent_seeds, "seed long, n long")
        .groupBy("seed").agg(F.sum("n").alias("n")), "seed-counts")
    total = counts.where("seed = -1").agg(F.sum("n")).first()[0] or 0
    rows = counts.where((F.col("seed") != -1) & (F.col("n") > COMMON_SHARE * total)).select("seed").toPandas()
    return np.sort(rows["seed"].to_numpy(np.int64).astype(np.uint64))


def _pieces(window: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                text, seed, content, first, windows = _cut(find_words(part.column("text"), SPACED), window, common)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)), pa.array(seed), pa.array(content),
                     pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["id", "seed", "content", "first", "windows"])
    return run


def _pack(window: int, common: np.ndarray):
    """Packed strings of the pieces that each document's ``wanted`` list names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found = find_words(part.column("text"), SPACED)
                text, seed, content, first, windows = _cut(found, window, common)
                wanted = part.column("wanted")
                owner = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
                named = set(zip(owner.tolist(), wanted.flatten().to_numpy().tolist(), strict=True))
                keep = np.array([pair in named for pair in zip(text.tolist(), content.tolist(), strict=True)], bool)
                text, seed, first, windows = text[keep], seed[keep], first[keep], windows[keep]
                begin = found.first[text] + first
                raw = found.data.tobytes()
                packed = [raw[a:b].decode() for a, b in zip(
                    found.starts[begin].tolist(), found.ends[begin + windows + window - 2].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)), pa.array(seed), pa.array(first.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(packed, pa.string())],
                    ["id", "seed", "first", "windows", "packed"])
    return run


def _earlier_windows(buckets: pa.Table, window: int) -> pa.RecordBatch:
    """Word ranges whose windows a smaller id in the same bucket has too, for some whole buckets."""
    found = find_words(buckets.column("packed").combine_chunks(), SPACED)
    windows = buckets.column("windows").to_numpy()
    piece = np.repeat(np.arange(len(windows)), windows)
    step = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = found.first[piece] + step
    key = span_hashes(found.hashes(), begin, begin + window)
    seed, doc = buckets.column("seed").to_numpy()[piece], buckets.column("id").to_numpy()[piece]
    order = np.lexsort((doc, key, seed))
    new = np.append(True, (key[order][1:] != key[order][:-1]) | (seed[order][1:] != seed[order][:-1]))
    smallest = doc[order][new][np.cumsum(new) - 1]
    late = np.zeros(len(piece), bool)
    late[order] = smallest < doc[order]
    # Neighbouring late windows of a piece form one range.
    start = late.copy()
    start[1:] &= ~late[:-1] | (piece[1:] != piece[:-1])
    stop = late.copy()
    stop[:-1] &= ~late[1:] | (piece[1:] != piece[:-1])
    a, b = np.flatnonzero(start), np.flatnonzero(stop)
    base = buckets.column("first").to_numpy()[piece[a]]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[a]), pa.array((base + step[a]).astype(np.int32)),
         pa.array((base + step[b] + window).astype(np.int32))], ["id", "first", "last"])


def _overlaps(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in whole_groups(batches, "seed"):
            yield _earlier_windows(buckets, window)
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            found = find_words(part.column("text"), SPACED)
            ranges = part.column("ranges")
            bounds = ranges.flatten()
            owner = np.repeat(np.arange(part.num_rows), ranges.value_lengths().fill_null(0).to_numpy())
            change = np.zeros(len(found.starts) + 1, np.int64)
            np.add.at(change, found.first[owner] + bounds.field("first").to_numpy(), 1)
            np.add.at(change, found.first[owner] + bounds.field("last").to_numpy(), -1)
            kept = np.cumsum(change[:-1]) == 0
            raw, n_words = found.data.tobytes(), np.diff(found.first)
            texts, removed = [], []
            for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
                stay = np.flatnonzero(kept[a:b]) + a
                removed.append(b - a - len(stay))
                texts.append(b" ".join([raw[s:e] for s, e in zip(
                    found.starts[stay].tolist(), found.ends[stay].tolist(), strict=True)]).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n_words), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """Per document its id, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if some run of ``window`` words that covers it also starts in
    a document with a smaller id. Runs are judged on the input texts. Words are
    parted by ASCII white space and compared unchanged; ``kept_text`` joins those
    left by single spaces.

    A null or empty text has no words. Texts shorter than a window are kept whole.
    Ids are whole numbers that name one text each; rows without id are left out,
    and a row that is repeated is returned as often as it occurs. Other columns
    are ignored.
    """
    if window < 2 * SEED_WORDS:
        raise ValueError(f"window must have at least {2 * SEED_WORDS} words")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    common = _common_seeds(texts)
    pieces = materialize(texts.mapInArrow(_pieces(window, common), _PIECES), "pieces")
    origins = pieces.groupBy("seed", "content").agg(F.min("id").alias("origin"), F.max("id").alias("latest"))
    copies = (
        pieces.join(origins.where("latest > origin"), ["seed", "content"]).where("id > origin")
        .select("id", "first", (F.col("first") + F.col("windows") + window - 1).alias("last")))

    shared = origins.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")
    wanted = (
        origins.join(shared, "seed", "left_semi")
        .groupBy(F.col("origin").alias("id")).agg(F.collect_list("content").alias("wanted")))
    packed = texts.join(wanted, "id").mapInArrow(_pack(window, common), _PACKED)
    overlaps = packed.repartition("seed").sortWithinPartitions("seed").mapInArrow(_overlaps(window), _RANGES)

    ranges = (
        copies.union(overlaps).distinct()
        .groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    return texts.join(ranges, "id", "left").mapInArrow(
        _remove, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
