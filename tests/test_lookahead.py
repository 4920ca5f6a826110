"""The segmented glucose look-ahead gives the same rows as the per-stay window."""

from __future__ import annotations

import os

from stayframe import jobs, spec
from stayframe.operators import timeseries as TS


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.collect()), key=repr)


def test_segmented_equals_plain_on_dirty_tables(spark, data_root):
    source = os.path.join(data_root, "odd")
    wide = TS.events_to_timeseries(jobs._cohort_events(spark, source))
    plain = TS.lead_columns(wide)
    segmented = TS.lead_columns(wide, segment_width=spec.BIN_WIDTH)
    assert _rows(plain) == _rows(segmented)
    assert _rows(TS.bin_timeseries(wide)) == _rows(TS.bin_timeseries(wide, segmented_lead=True))


def test_segment_boundaries(spark):
    # Made-up rows: readings on both sides of bin edges, an empty hour, a lone last row.
    rows = [(1, -61, 1.0), (1, -59, None), (1, 59, 3.0), (1, 60, 4.0), (1, 600, None),
            (1, 601, 6.0), (2, 5, 7.0)]
    wide = spark.createDataFrame(rows, f"{spec.STAY} long, {spec.OFFSET} long, glucose double")
    got = TS.lead_columns(wide, segment_width=60).orderBy(spec.STAY, spec.OFFSET)
    assert [r.glucose for r in got.collect()] == [None, 3.0, 4.0, None, 6.0, None, None]
