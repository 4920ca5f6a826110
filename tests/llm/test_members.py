"""Keeping and dropping rows by id equals plain membership."""

from __future__ import annotations

from stayframe.llm import members
from stayframe.llm.members import drop_members, keep_members


def test_equals_plain_membership(spark, monkeypatch):
    # So few bits that many ids share one.
    monkeypatch.setattr(members, "MOST_BITS", 9)
    rows = spark.createDataFrame([(i * 7 - 900, "t", i) for i in range(400)] + [(None, "n", 0), (5, "a", 0), (5, "a", 0)], "id long, row string, part int")
    ids = spark.createDataFrame([(i * 21 - 900,) for i in range(100)] + [(5,), (5,), (None,)], "id long")
    wanted = {r.id for r in ids.collect()} - {None}
    kept, dropped = keep_members(rows, ids, "id"), drop_members(rows, ids, "id")
    assert kept.columns == dropped.columns == rows.columns
    everything = [tuple(r) for r in rows.collect()]
    order = lambda found: sorted(found, key=str)
    assert order(map(tuple, kept.collect())) == order(r for r in everything if r[0] in wanted)
    assert order(map(tuple, dropped.collect())) == order(r for r in everything if r[0] not in wanted)
    assert keep_members(rows, ids.limit(0), "id").count() == 0 and drop_members(rows, ids.limit(0), "id").count() == 403
