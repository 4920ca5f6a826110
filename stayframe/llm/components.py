"""Connected components of a graph, as joins and aggregates over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.plans.storage import materialize


def _linked_to_least(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Links each node's ``neighbours`` (a: node, b: neighbour) and itself to the least of them."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (columns a and b).

    A component is named by its least node. Each round links the larger neighbours
    of every node to its least one, then the smaller ones, so paths shrink to stars
    in a logarithmic number of rounds. Rounds are stored in the checkpoint folder;
    only their row count and checksum reach the driver. Edges with a null end and
    loops are ignored, and repeated edges count once.
    """
    current = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a != b").distinct(), "edges")
    mark = _mark(current)
    while mark[0]:
        both = current.union(current.select("b", "a"))
        wide = _linked_to_least(both.where("b > a"), both).where("a != b").distinct()
        narrow = (
            _linked_to_least(wide, wide)
            .union(wide.groupBy("a").agg(F.min("b").alias("b")))
            .where("a != b").distinct())
        current = materialize(narrow, "edges")
        previous, mark = mark, _mark(current)
        if mark == previous:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _mark(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
