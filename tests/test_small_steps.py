"""Single steps on a few made-up events, with rows worked out by hand."""

from __future__ import annotations

from stayframe import spec
from stayframe.operators import cohort as C
from stayframe.operators import timeseries as TS


def _events(spark):
    rows = [(1, 0, "pH", 7.1), (1, 0, "pH", 7.3), (1, 61, "pH", None), (1, 61, "glucose", 100.0),
            (1, 90, "lactate", 1.0), (2, -30, "glucose", 90.0), (2, 59, "glucose", 80.0)]
    return spark.createDataFrame(rows, spec.EVENT_SCHEMA)


def test_pivot(spark):
    wide = TS.pivot_events(TS.resolve_duplicates(_events(spark))).select(spec.STAY, spec.OFFSET, "glucose", "ph", "heart_rate")
    assert sorted(map(tuple, wide.collect())) == [
        (1, 0, None, 7.3, None), (1, 61, 100.0, None, None), (2, -30, 90.0, None, None), (2, 59, 80.0, None, None)]


def test_stay_minutes_and_last_row_of_each_hour(spark):
    assert sorted(map(tuple, TS.attach_stay_key(_events(spark)).collect())) == [(1, 0), (1, 61), (1, 90), (2, -30), (2, 59)]
    last = TS.last_row_per_bin(TS.with_bin(_events(spark))).select(spec.STAY, spec.BIN, "last_offset")
    assert sorted(map(tuple, last.collect())) == [(1, 0, 0), (1, 1, 90), (2, 0, 59)]


def test_stay_columns_and_keys(spark):
    values = {f.name: None for f in spec.PATIENT_SCHEMA.fields}
    patients = spark.createDataFrame([tuple((values | {spec.STAY: s}).values()) for s in (7, 7, 9)], spec.PATIENT_SCHEMA)
    stays = C.select_stay_columns(patients)
    assert stays.columns == list(spec.STAY_COLUMNS) and spec.PERSON not in stays.columns and stays.count() == 3
    assert sorted(r[0] for r in C.cohort_stay_ids(stays).collect()) == [7, 9]
