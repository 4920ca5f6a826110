"""Merkle trees and proofs against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stayframe.llm import merkle
from stayframe.llm.merkle import add_proofs, fold, leaf_digest, proof_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def by_hand(leaves):
    """The root of ``leaves`` and each leaf's siblings, lowest first."""
    nodes, siblings, places = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            siblings[i] += nodes[at ^ 1:(at ^ 1) + 1]
            places[i] = at // 2
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("block_levels,broadcast_bytes", [(2, 4 << 20), (10, 0)])
def test_roots_and_proofs(spark, monkeypatch, block_levels, broadcast_bytes):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BROADCAST_BYTES", broadcast_bytes)
    sizes = {None: 3, "": 1, "de": 2, "en": 70, "fr": 33, "é": 1, "z": 16}
    rows = [(i, lang, f"text {i}", "x") for lang, n in sizes.items() for i in range(n)] + [(None, "de", None, "y"), (5, "en", "text 5", "x")]
    frame = spark.createDataFrame(rows, "id int, lang string, text string, root string").repartition(5)
    found = fold(add_proofs(frame.withColumn("leaf", leaf_digest("id", "lang", "text")), "leaf", "lang", ["id"]), "leaf")
    got = sorted((r.lang or "", r.lang is not None, r.id is not None, r.id or 0, r.leaf, r.subroot, r.root, r.folded_root, r.proof_sha256)
                 for r in found.withColumn("proof_sha256", proof_digest()).collect())

    item = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    keyed = sorted(((lang or "").encode(), lang is not None, i is not None, i or 0, sha(item(i), item(lang), item(text))) for i, lang, text, _ in rows)
    groups = sorted(([k, [r[-1] for r in g]] for k, g in groupby(keyed, lambda r: r[:2])), key=lambda g: (g[0][1], g[0][0]))
    trees = [by_hand(leaves) for _, leaves in groups]
    root, upper = by_hand([r for r, _ in trees])
    expected = [
        (lang.decode(), known, leaf, subroot, root, root, sha(*siblings, *above))
        for ((lang, known), leaves), (subroot, proofs), above in zip(groups, trees, upper, strict=True)
        for leaf, siblings in zip(leaves, proofs, strict=True)]
    assert sorted(r[:2] + r[4:] for r in got) == sorted(expected)


def test_one_changed_value_breaks_only_its_row(spark):
    rows = spark.range(40).select("id", F.lit("en").alias("lang"), leaf_digest("id").alias("leaf"))
    found = add_proofs(rows, "leaf", "lang", ["id"]).withColumn("seen", leaf_digest(F.when(F.col("id") == 7, 8).otherwise(F.col("id"))))
    assert {r.id for r in fold(found, "seen").where("folded_root != root").collect()} == {7}


def test_empty_table_and_values_that_run_together(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None)], "a string, b string")
    assert rows.select(leaf_digest("a", "b").alias("x")).distinct().count() == 4
    assert add_proofs(rows.select("a", leaf_digest("b").alias("leaf")).limit(0), "leaf", "a", ["a"]).count() == 0
