"""Join documents whose sets of word sequences are similar.

Two texts are linked if the Jaccard similarity of their sets of ``size`` consecutive
words reaches the threshold. Texts with equal sets are copies; one of them stands for
all, with the number it stands for.

1. Each set is sketched by the minima of some hash functions, in bands of a few rows.
   Sets that agree in a whole band are candidates. Numbers of bands and rows follow
   from the recall that is wanted at the threshold.
2. The smallest document id of a band's bucket leads it. Documents gather around
   their leaders, so a pair that shares several bands usually meets once.
3. Groups meet in tiles of a bounded number of documents, and each tile compares full
   sets. A group of any size is spread over many tasks that way. Tiles return sums of
   links and one edge per document, never pairs.
4. Connected components of those edges are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.llm.components import connected_components
from stayframe.llm.groups import whole_groups
from stayframe.llm.members import keep_members
from stayframe.llm.words import ALPHANUMERIC, chunks, find_words, mix, span_hashes
from stayframe.plans.storage import materialize

MAX_HASHES = 128
# A tile compares two blocks of about this many documents.
BLOCK = 256


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows) that find a pair of this similarity with at least this probability.

    Of the choices within ``max_hashes`` hash functions, the one with most rows has
    the fewest other pairs among its candidates.
    """
    fitting = []
    for rows in range(1, max_hashes + 1):
        bands = ceil(log(1 - recall) / log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= max_hashes:
            fitting.append((bands, rows))
    if not fitting:
        raise ValueError("no choice of bands reaches this recall; allow more hash functions")
    return fitting[-1]


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word sequences and the n + 1 bounds of each text's part. A text of
    fewer words has one sequence, a text without words has none."""
    found = find_words(texts, ALPHANUMERIC, lower=True)
    words = np.diff(found.first)
    n = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    bounds = np.append(0, np.cumsum(n))
    begin = np.arange(bounds[-1]) + np.repeat(found.first[:-1] - bounds[:-1], n)
    end = np.minimum(begin + size, np.repeat(found.first[1:], n))
    return span_hashes(found.hashes(), begin, end), bounds


def _sketches(size: int, bands: int, rows: int):
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 32, bands * rows, np.uint32)[:, None] | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, np.uint32)[:, None]
    band_keys = rng.integers(0, 1 << 63, (bands, rows), np.uint64) | np.uint64(1)

    def buckets(shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 4096):
            least = np.minimum(least, (short[at:at + 4096] * factors + shifts).min(axis=1))
        return mix((least.reshape(bands, rows).astype(np.uint64) * band_keys).sum(axis=1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                hashes, bounds = _shingles(part.column("text"), size)
                sets, sizes, found = [], [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own = np.unique(hashes[a:b])
                    sizes.append(len(own))
                    sets.append(int(mix(own * np.uint64(3)).sum(dtype=np.uint64).astype(np.int64)))
                    found.append(buckets(own).astype(np.int64) if len(own) else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sets, pa.int64()), pa.array(sizes, pa.int32()),
                     pa.array(found, pa.list_(pa.int64()))], ["id", "content", "size", "buckets"])
    return run


def _members(size: int):
    """Each document's sorted set of sequences, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                hashes, bounds = _shingles(part.column("text"), size)
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(
                    bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("id", "copies", "leaders")] + [pa.array(sets, pa.binary())],
                    ["id", "copies", "leaders", "sequences"])
    return run


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of the pairs of sets that reach the similarity, from exact set sizes."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((n, n), np.float32)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((n, min(4096, int(shared.sum()) - at)), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        common += has @ has.T
    either = sizes[:, None] + sizes[None, :] - common
    linked = common >= similarity * either - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _compare(tile: pa.Table, similarity: float) -> pa.RecordBatch:
    """Links of the documents in one tile, and the smallest document each is connected to."""
    _, once = np.unique(tile.column("id").to_numpy(), return_index=True)
    tile = tile.take(pa.array(once))
    ids, copies = tile.column("id").to_numpy(), tile.column("copies").to_numpy()
    linked = _similar([np.frombuffer(s, np.uint64) for s in tile.column("sequences").to_pylist()], similarity)
    labels = ids.copy()
    while True:
        least = np.minimum(labels, np.where(linked, labels[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == labels).all():
            break
        labels = least
    # A pair counts in the tile of its smallest common leader, and only between blocks
    # if the tile has two.
    counted = linked
    leader, block = tile.column("leader")[0].as_py(), tile.column("block").to_numpy()
    if tile.column("crossing")[0].as_py():
        counted = counted & (block[:, None] != block[None, :])
    lists = tile.column("leaders").combine_chunks()
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    others = lists.flatten().to_numpy()
    smaller = others < leader
    if smaller.any():
        names, column = np.unique(others[smaller], return_inverse=True)
        led = np.zeros((len(ids), len(names)), np.float32)
        led[owner[smaller], column] = 1
        counted = counted & (led @ led.T == 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(labels), pa.array(counted @ copies.astype(np.int64))], ["id", "least", "links"])


def _tiles(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in whole_groups(batches, "tile"):
            keys = tiles.column("tile").to_numpy()
            begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist()
            for a, b in zip(begin, [*begin[1:], len(keys)], strict=True):
                if b - a > 1:
                    yield _compare(tiles.slice(a, b - a), similarity)
    return run


def similar_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
    similarity: float = 0.8, recall: float = 0.9995,
) -> DataFrame:
    """Per document its id, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other documents whose similarity reaches the
    threshold, copies included. ``class_id`` is the smallest id among the documents
    that links connect. A pair at the threshold is found with probability ``recall``,
    a more similar one more likely; no found pair is wrong.

    Words are runs of letters, digits and non-ASCII characters, without regard to the
    case of A-Z. A text with fewer than ``size`` words is one sequence. Null texts
    and texts without words are in a class of their own, without links. Ids are
    whole numbers; rows without id are left out and repeated rows are one document.
    Other columns are ignored.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = materialize(
        texts.mapInArrow(_sketches(size, bands, rows), "id long, content long, size int, buckets array<long>"), "sketches")
    filled = sketches.where("size > 0")
    classes = materialize(
        filled.select("id", "content", "size").distinct()
        .groupBy("content", "size").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")

    banded = filled.join(classes.select(F.col("first").alias("id"), "copies"), "id").select(
        "id", "copies", F.explode("buckets").alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    led = materialize(
        banded.join(leaders.select("bucket", "leader"), "bucket").select("id", "copies", "leader").distinct(), "leaders")

    # Groups of more than one block are compared block by block: a document of block i
    # goes to the tiles (i, k) and (k, i) of all blocks k.
    blocks = led.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = keep_members(texts, led, "id").join(
        led.groupBy("id", "copies").agg(F.collect_list("leader").alias("leaders")), "id",
    ).mapInArrow(_members(size), "id long, copies long, leaders array<long>, sequences binary")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiled = (
        members.withColumn("leader", F.explode("leaders")).join(blocks, "leader").withColumn("block", block)
        .select("*", other)
        .withColumn("tile", F.xxhash64("leader", F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("crossing", F.col("block") != F.col("other"))
        .select("tile", "leader", "block", "crossing", "id", "copies", "leaders", "sequences"))
    found = materialize(
        tiled.repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(_tiles(similarity), "id long, least long, links long"), "links")

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
        .join(links.withColumnRenamed("id", "first"), "first", "left")
        .select("content", "size", F.coalesce("component", "first").alias("class"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return sketches.select("id", "content", "size").distinct().join(named, ["content", "size"], "left").select(
        F.col("id").alias(id_col), F.coalesce("class", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
