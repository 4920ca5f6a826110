"""Exact search for the vectors with the highest inner products.

Vectors are stored in blocks by descending length. A block of queries first meets the
longest vectors, which gives each query a score that its best ones can't fall below.
Then it meets the other blocks, and three bounds leave out what can't reach that
score: the product of the largest lengths of two blocks, the product of the lengths
of a query and a vector, and a partial sum. For partial sums, vectors are rotated so
that the first coordinates hold most of their length; the rest adds at most the
product of the remaining lengths (Cauchy-Schwarz). What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.plans.storage import materialize

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
_BLOCKS = "part int, ids binary, vectors binary, longest double, rows int"
_RESULTS = "query_block long, query_id long, vec_id long, score double"


def _gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the outer products of a partition's vectors, for each number of components."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        lists = batch.column("vector")
        sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        ends = np.cumsum(sizes)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            own = values[(ends[rows] - size)[:, None] + np.arange(size)]
            sums[size] = sums.get(size, 0) + own.T @ own
    for size, total in sums.items():
        yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "gram": [total.ravel().tolist()]})


def _rotation(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Principal directions of the vectors, strongest first. Only sums reach the driver."""
    parts = vectors.mapInArrow(_gram, "size int, gram array<double>")
    cells = parts.select(F.posexplode("gram")).groupBy("pos").agg(F.sum("col").alias("sum")).toPandas()
    gram = np.zeros(dimensions**2)
    gram[cells["pos"]] = cells["sum"]
    _, directions = np.linalg.eigh(gram.reshape(dimensions, dimensions))
    return np.ascontiguousarray(directions[:, ::-1])


def _pack(rows: int):
    """Blocks of at most ``rows`` vectors, with the number of their partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values = part.column("vector").flatten().to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([part.column("id").to_numpy().tobytes()], pa.binary()),
                    pa.array([values.tobytes()], pa.binary()), pa.array([float(part.column("length").to_numpy().max())]),
                    pa.array([part.num_rows], pa.int32())], ["part", "ids", "vectors", "longest", "rows"])
    return run


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Stored blocks by descending length, with a number of their own."""
    n = max(1, -(-vectors.count() // rows))
    packed = vectors.repartitionByRange(n, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    stored = materialize(packed.mapInArrow(_pack(rows), _BLOCKS), name)
    return stored.withColumn("block", F.xxhash64("ids"))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _search(k: int, directions: np.ndarray):
    """Best vectors of each block for each query of the block it meets."""
    head = max(1, directions.shape[1] // 4)

    def tails(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = vectors @ directions
        return turned[:, :head], np.sqrt((turned[:, head:] ** 2).sum(axis=1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
            queries, vectors = (
                np.frombuffer(row[c], np.float64).reshape(len(i), -1)
                for c, i in (("queries", query_ids), ("vectors", ids)))
            least = np.full(len(query_ids), -np.inf)
            if row["floors"] is not None:
                known = {f["query_id"]: f["floor"] for f in row["floors"]}
                least = np.array([known.get(q, -np.inf) for q in query_ids.tolist()])
            lengths = np.sqrt((vectors**2).sum(axis=1))
            query_lengths = np.sqrt((queries**2).sum(axis=1))
            (heads, rest), (query_heads, query_rest) = tails(vectors), tails(queries)
            found: list[tuple[np.ndarray, ...]] = []
            for q, query in enumerate(queries):
                # Bounds are widened a little, as rotated sums are rounded.
                margin = 1e-9 * query_lengths[q] * lengths[0] + 1e-9 if len(lengths) else 0
                upto = int(np.searchsorted(-lengths * query_lengths[q], -(least[q] - margin), "right"))
                bound = heads[:upto] @ query_heads[q] + rest[:upto] * query_rest[q]
                near = np.flatnonzero((bound >= least[q] - margin) & (ids[:upto] != query_ids[q]))
                scores = vectors[near] @ query
                best = _best(scores, ids[near], k)
                block = np.full(len(best), row["query_block"])
                found.append((block, np.full(len(best), query_ids[q]), ids[near[best]], scores[best]))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["query_block", "query_id", "vec_id", "score"])
    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector",
) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every query.

    Returns rows (query_id, rank from 1, vec_id, score double), fewer than ``k`` for a
    query if there are no more vectors. A vector with the query's own id is left out,
    and ties go to the smaller id. Sums of whole numbers below 2**53 are exact.

    Both tables have an integer id and an array of doubles. Rows take no part if
    their id or array is null, if a component is null or not finite, or if they have
    another number of components than most vectors (the smaller number, if two are as
    frequent). Repeated ids count as vectors of their own; other columns are ignored.
    """
    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where("id is not null").where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))).withColumn(
            "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))

    candidates, asked = usable(vectors), usable(queries)
    common = candidates.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions = common and common["size"]
    schema = "query_id long, rank int, vec_id long, score double"
    if not dimensions:
        return vectors.sparkSession.createDataFrame([], schema)
    same = F.size("vector") == dimensions
    candidates, asked = candidates.where(same), asked.where(same)
    directions = _rotation(candidates, dimensions)
    stored = _blocks(candidates, BLOCK_ROWS, "vectors")
    asked_blocks = _blocks(asked, QUERY_ROWS, "queries").select(
        "part", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"), F.col("longest").alias("query_longest"), F.col("rows").alias("query_rows"))
    search = _search(k, directions)
    parts = asked_blocks.agg(F.max("part")).first()[0]
    if parts is None:
        return vectors.sparkSession.createDataFrame([], schema)
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts))).alias("part")

    # The block of the longest vectors gives each query a floor: its k-th score there.
    longest = stored.orderBy(F.desc("longest"), "block").limit(1).select("block", "ids", "vectors", every_part)
    no_floors = F.lit(None).cast("array<struct<query_id: long, floor: double>>").alias("floors")
    started = materialize(
        longest.join(asked_blocks, "part").select("query_block", "query_ids", "queries", "ids", "vectors", no_floors)
        .mapInArrow(search, _RESULTS), "first-scores")
    floors = _top(started, k).where(F.col("rank") == k).groupBy("query_block").agg(
        F.collect_list(F.struct("query_id", F.col("score").alias("floor"))).alias("floors"), F.min("score").alias("lowest"))

    # Blocks are paired by their headers alone. A pair whose lengths can't reach the
    # lowest floor of its queries is never read.
    headers = asked_blocks.select("part", "query_block", "query_longest", "query_rows").join(floors, "query_block", "left")
    reaches = (F.size("floors") < F.col("query_rows")) | F.col("lowest").isNull() | (
        F.col("query_longest") * F.col("longest") * (1 + 1e-9) >= F.col("lowest"))
    pairs = (
        stored.join(longest.select("block"), "block", "left_anti").select("block", "longest", every_part)
        .join(headers, "part").where(reaches).select("block", "query_block", "floors"))
    others = (
        pairs.join(stored.select("block", "ids", "vectors"), "block")
        .join(asked_blocks.select("query_block", "query_ids", "queries"), "query_block")
        .select("query_block", "query_ids", "queries", "ids", "vectors", "floors").mapInArrow(search, _RESULTS))
    return _top(started.union(others), k).select("query_id", "rank", "vec_id", "score")
