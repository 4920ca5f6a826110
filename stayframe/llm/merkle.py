"""Merkle trees over tables: one digest for all rows, and a proof for each of them.

Rows are the leaves of a tree for each group, and the groups' roots are the leaves of a
tree above. Every two consecutive nodes are hashed to one, level by level, until one is
left; an odd last node is hashed alone.

1. Positions within groups follow from a range partitioning, so large groups are split.
2. Blocks of consecutive leaves are folded to one node each, in a few passes for any
   number of rows.
3. Each node starts with its sibling. Self-joins then double the distance to the
   ancestor that a node's siblings reach, and append those of that ancestor, until
   every leaf has its siblings up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.plans.joins import lookup
from stayframe.plans.ordering import number_within_groups
from stayframe.plans.storage import materialize

# Leaves that are folded together: 2 to the power of BLOCK_LEVELS.
BLOCK_LEVELS = 10
DIGEST_BYTES = 32
# Ancestors are broadcast up to this many bytes. Where there are more, each has few
# enough descendants to meet them in one task.
BROADCAST_BYTES = 4 << 20


def leaf_digest(*values: Column | str) -> Column:
    """Hexadecimal SHA-256 of a row's values, each with its length, so that no two rows
    have the same digest by running together. Null is a dash."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hash(*digests: bytes) -> bytes:
    """Digest of the digests' hexadecimal text."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def _fold(block_levels: int):
    """Every node below the top of each block with its sibling, and the block's top."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                nodes = [n["digest"] for n in sorted(block["nodes"], key=lambda n: n["at"])]
                level, at, out = block["level"], block["block"] << block_levels, []
                for _ in range(min(block_levels, block["height"] - level)):
                    out += [(level, at + i, b"".join(nodes[i ^ 1:(i ^ 1) + 1]), None) for i in range(len(nodes))]
                    nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
                    level, at = level + 1, at >> 1
                out.append((level, at, b"", nodes[0]))
                levels, places, siblings, tops = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["tree"]] * len(out), pa.string()), pa.array([block["height"]] * len(out), pa.int32()),
                     pa.array(levels, pa.int32()), pa.array(places, pa.int64()),
                     pa.array(siblings, pa.binary()), pa.array(tops, pa.binary())],
                    ["tree", "height", "level", "at", "siblings", "top"])
    return run


def _nodes(leaves: DataFrame, tallest: int) -> tuple[DataFrame, DataFrame]:
    """All nodes with their siblings, and each tree's root, from leaves (tree, height, at, digest)."""
    nodes, current = None, leaves.withColumn("level", F.lit(0))
    for _ in range(max(1, -(-tallest // BLOCK_LEVELS))):
        block = F.shiftright("at", BLOCK_LEVELS).alias("block")
        folded = materialize(
            current.groupBy("tree", "height", "level", block).agg(F.collect_list(F.struct("at", "digest")).alias("nodes"))
            .mapInArrow(_fold(BLOCK_LEVELS), "tree string, height int, level int, at long, siblings binary, top binary"), "merkle-nodes")
        inner = folded.where("top is null").drop("top")
        tops = folded.where("top is not null").select("tree", "height", "level", "at", F.col("top").alias("digest"))
        roots = tops.where("level = height")
        nodes, ended = (inner, roots) if nodes is None else (nodes.union(inner), ended.union(roots))
        current = tops.where("level < height")
    return nodes, ended.select("tree", F.col("digest").alias("root"))


def _siblings_to_root(nodes: DataFrame, tallest: int) -> DataFrame:
    """Leaves (tree, at) with the ``siblings`` on their way to the root, lowest first.

    After each join, nodes on levels that are multiples of ``reach`` know their siblings up
    to the next such level. An ancestor's descendants on the level below it are ``1 << reach``
    at most, and ancestors get rarer by the same factor. So where many rows
    share an ancestor, few ancestors are left, which are broadcast.
    """
    reach = 1
    while reach < tallest:
        lower = nodes.where(F.col("level") % (2 * reach) == 0).withColumn("up", F.shiftright("at", reach))
        upper = nodes.where(F.col("level") % (2 * reach) == reach).select(
            "tree", (F.col("level") - reach).alias("level"), F.col("at").alias("up"), F.col("siblings").alias("further"))
        if upper.count() * DIGEST_BYTES * (reach + 1) <= BROADCAST_BYTES:
            upper = F.broadcast(upper)
        joined = lower.join(upper, ["tree", "level", "up"], "left")
        nodes = materialize(joined.select(
            "tree", "height", "level", "at", F.concat("siblings", F.coalesce("further", F.lit(bytearray()))).alias("siblings")), "merkle-proofs")
        reach *= 2
    return nodes.where("level = 0").select("tree", "at", "siblings")


def _proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (tree, at, digest) with ``n`` of their tree and their ``siblings``; the roots (tree, root)."""
    height = F.when(F.col("n") == 1, 0).otherwise(F.length(F.bin(F.col("n") - 1))).cast("int")
    sizes = materialize(leaves.groupBy("tree").agg(F.count("*").alias("n")).withColumn("height", height), "merkle-sizes")
    tallest = sizes.agg(F.max("height")).first()[0] or 0
    sized = lookup(leaves, sizes, "tree", ["at"], "inner")
    nodes, roots = _nodes(sized.select("tree", "height", "at", F.unhex("digest").alias("digest")), tallest)
    return sized.drop("height").join(_siblings_to_root(nodes, tallest), ["tree", "at"], "left"), roots


def add_proofs(rows: DataFrame, leaf_col: str, group_col: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``subroot``, the ``root``, and a ``proof`` of their place in the tree.

    Leaves of a group ascend by ``order``, nulls first; rows that agree in it ascend by their
    leaf. Group roots ascend by the UTF-8 bytes of the group, null first. ``proof`` has the
    steps from the leaf to the root, for :func:`fold`: ``siblings`` has all digests on the
    way, 32 bytes each, and ``trees`` the position and size in both trees. All
    rows are kept, and repeated ones are leaves of their own. Columns named like the
    added ones are replaced. An empty table has no root.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.struct(*order).alias("place"), F.col(leaf_col).alias("digest"), F.struct(*kept).alias("row"))
    numbered = number_within_groups(leaves, ["tree"], [F.col("place"), F.col("digest")], out_col="at", out_type="long")
    lower, roots = _proofs(numbered.drop("place").withColumn("at", F.col("at") - 1))

    groups = number_within_groups(roots.withColumnRenamed("tree", "group"), [], [F.col("group")], out_col="at", out_type="long")
    upper, top = _proofs(groups.select(
        F.lit("").alias("tree"), "group", (F.col("at") - 1).alias("at"), F.lower(F.hex("root")).alias("digest")))
    upper = materialize(upper.join(F.broadcast(top), "tree").select(  # one root
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.lower(F.hex("root")).alias("root"),
        F.struct("at", "n").alias("upper_place"), F.col("siblings").alias("upper_siblings")), "merkle-groups")
    none = F.lit(bytearray())
    proof = F.struct(
        F.concat(F.coalesce("siblings", none), F.coalesce("upper_siblings", none)).alias("siblings"),
        F.array(F.struct("at", "n"), "upper_place").alias("trees"))
    return lookup(lower, upper, "tree", ["at"], "inner").select(
        *[F.col("row")[c].alias(c) for c in kept], "subroot", "root", proof.alias("proof"))


def proof_digest(proof: str = "proof") -> Column:
    """Hexadecimal SHA-256 of all digests of a proof."""
    return F.sha2(F.lower(F.hex(F.col(proof)["siblings"])), 256)


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = []
        for leaf, proof in zip(batch.column("leaf").to_pylist(), batch.column("proof").to_pylist(), strict=True):
            node, siblings, used = bytes.fromhex(leaf), proof["siblings"], 0
            for tree in proof["trees"]:
                at, last = tree["at"], tree["n"] - 1
                while last:
                    if at ^ 1 <= last:
                        other = siblings[used:used + DIGEST_BYTES]
                        used += DIGEST_BYTES
                        node = _hash(other, node) if at & 1 else _hash(node, other)
                    else:
                        node = _hash(node)
                    at, last = at >> 1, last >> 1
            roots.append(node.hex())
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(roots, pa.string())], ["row", "root"])


def fold(rows: DataFrame, leaf_col: str, into: str = "folded_root", proof_col: str = "proof") -> DataFrame:
    """``rows`` with the root that ``leaf_col`` leads to by the siblings of its proof.

    It equals the tree's root only if the leaf is the one that the proof was made for.
    """
    kept = [c for c in rows.columns if c != into]
    parts = rows.select(F.struct(*kept).alias("row"), F.col(leaf_col).alias("leaf"), F.col(proof_col).alias("proof"))
    schema = parts.select("row", F.lit(None).cast("string").alias("root")).schema
    return parts.mapInArrow(_folded, schema).select(*[F.col("row")[c].alias(c) for c in kept], F.col("root").alias(into))
