"""Writers of per-stay exports, and pruning an export tree that exists."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pyarrow.parquet as pq

from stayframe import jobs, spec
from stayframe.sources.exports import StayExports
from stayframe.sources.sinks import assign_writers, rows_per_hour, write_per_stay


def test_pruning_removes_exactly_the_stays_without_series(spark):
    # Made-up events: stays 1 and 2 have a series, 3 and -4 don't.
    events = spark.createDataFrame([(s, m, "pH", 7.0) for s in (1, 2, 3, -4) for m in (5, 9)], spec.EVENT_SCHEMA)
    exports = StayExports(spark)
    exports.write("lab", events, [spec.OFFSET])
    exports.write("nurse", events.where(f"{spec.STAY} != 2"), [spec.OFFSET])
    exports.write("series", events.where(f"{spec.STAY} in (1, 2)"), [spec.OFFSET])
    folder = exports.path("lab").removeprefix("file:")
    os.makedirs(os.path.join(folder, f"{spec.STAY}=unknown"))
    assert exports.prune() == 4
    assert exports.prune() == 0
    stays = lambda name: sorted(r[0] for r in exports.read(name, spec.EVENT_SCHEMA).select(spec.STAY).distinct().collect())
    assert (stays("lab"), stays("nurse"), stays("series")) == ([1, 2], [1], [1, 2])
    assert {f"{spec.STAY}=unknown", "columns"} <= set(os.listdir(folder))
    assert exports.read("lab", spec.EVENT_SCHEMA).count() == 4


def test_a_large_stay_is_cut_between_hours_for_several_writers(spark, scratch_dir):
    # Made-up events: stay 5 has most rows, some without an offset, over ten hours.
    rows = [(5, None if i % 40 == 0 else i % 600 - 60, "pH", float(i)) for i in range(2000)] + [(s, 3, "pH", 1.0) for s in range(100, 140)]
    events = spark.createDataFrame(rows, spec.EVENT_SCHEMA)
    placed = assign_writers(events, spec.OFFSET, 8).collect()
    assert len(placed) == len(rows) and {r._writer for r in placed} <= set(range(8))
    writers = [r._writer for r in sorted((r for r in placed if r[0] == 5), key=lambda r: (r[1] is None, r[1] or 0))]
    assert writers == sorted(writers) and len(set(writers)) >= 6
    assert max(Counter(r._writer for r in placed).values()) < 2.2 * len(rows) / 8
    write_per_stay(events, os.path.join(scratch_dir, "events"), [spec.OFFSET], num_partitions=8)
    files = sorted(glob.glob(os.path.join(scratch_dir, "events", f"{spec.STAY}=5", "*.parquet")))
    offsets = [o for f in files for o in pq.read_table(f).column(spec.OFFSET).to_pylist()]
    assert len(files) >= 6 and offsets == sorted((r[1] for r in rows if r[0] == 5), key=lambda o: (o is None, o or 0))


def test_counting_rows_for_writers_parses_no_values(spark, data_root):
    events = jobs.lab_events(spark, os.path.join(data_root, "sf0.001"))
    plan = rows_per_hour(events, spec.OFFSET)._jdf.queryExecution().executedPlan().toString()
    assert "labresultoffset" in plan and "labresult#" not in plan
