"""Positions within groups, checked against a brute-force numbering."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stayframe import jobs
from stayframe.plans.ordering import number_in_blocks, number_within_groups


def test_positions_with_a_hot_group(spark):
    # Made-up rows: group 7 holds most rows, so it is cut by several range partitions.
    rows = [(7, i % 97, i) for i in range(3000)] + [(g, i, i) for g in range(20) for i in range(5)]
    rows += [(None, 1, 1), (3, None, 2)]
    df = spark.createDataFrame(rows, "g long, o long, v long")
    out = number_within_groups(df, ["g"], [F.col("o").asc_nulls_last(), F.col("v")], "pos",
                               num_partitions=6)
    got = {}
    for g, o, v, pos in out.select("g", "o", "v", "pos").collect():
        got.setdefault(g, []).append(((o is None, o or 0, v), pos))
    for g, items in got.items():
        ordered = sorted(items)
        assert [p for _, p in ordered] == list(range(1, len(items) + 1)), g
    assert out.count() == len(rows)


def test_global_numbering(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "k long")
    out = number_within_groups(df, [], [F.col("k")], "pos", num_partitions=4)
    assert sorted((r.k, r.pos) for r in out.collect()) == [(k, k + 1) for k in range(101)]


def test_numbering_in_blocks(spark):
    # Made-up rows: group 7 is large, has ties and negative values, and lacks some offsets.
    rows = [(7, i * 31 % 501 - 90, i) for i in range(2000)] + [(7, None, i) for i in range(50)]
    rows += [(g, 10 * g, 1) for g in range(5)] * 2
    df = spark.createDataFrame(rows, "g long, o long, v long")
    block = F.coalesce(F.floor(F.col("o") / 60), F.lit(10**6))
    out = number_in_blocks(df, "g", [block], [F.col("o").asc_nulls_last(), F.col("v")], "pos")
    found = sorted(map(tuple, out.collect()), key=lambda r: (r[0], r[3]))
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2]))
    assert [r[:3] for r in found] == ordered
    for g in {r[0] for r in rows}:
        assert [r[3] for r in found if r[0] == g] == list(range(1, sum(r[0] == g for r in rows) + 1))


def test_long_logs_are_numbered_without_a_stored_copy(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for job in (jobs.order_events, jobs.sort_within_stay):
        stored = [f for f in job(spark, folder).inputFiles() if folder not in f]
        assert stored and all("/cohort-keys-" in f for f in stored)
