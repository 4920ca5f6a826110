"""Jobs whose output is fixed only in part: file-order codes and per-stay positions."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from stayframe import jobs, spec


def _patients(rows):
    names = ["patientunitstayid", "uniquepid", "gender", "age", "ethnicity", "apacheadmissiondx",
             "hospitaldischargeyear", "hospitaldischargeoffset", "admissionheight",
             "hospitaladmitoffset", "admissionweight", "hospitaldischargestatus",
             "unitdischargeoffset", "unitdischargestatus"]
    cols = list(zip(*rows))
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(),
             pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.string(),
             pa.int64(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(cols, types)], names=names)


def test_file_order_codes_follow_rows_not_keys(spark, scratch_dir):
    # Made-up stays stored out of key order: 30 comes first in the file.
    def row(stay, person, dx):
        return (stay, person, "Male", "50", "Asian", dx, 2014, 100, 170.0, 0, 80.0, "Alive",
                50, "Alive")
    rows = [row(30, "A", "Sepsis"), row(10, "B", "Asthma"), row(20, "C", None),
            row(40, "D", "Asthma")]
    pq.write_table(_patients(rows), os.path.join(scratch_dir, "patient.parquet"))
    by_file = {r[0]: r[1] for r in jobs.encode_diagnosis_file_order(spark, scratch_dir).collect()}
    by_key = {r[0]: r[1] for r in jobs.encode_diagnosis(spark, scratch_dir).collect()}
    assert by_file == {30: 0, 10: 1, 20: 2, 40: 1}
    assert by_key == {10: 0, 20: 1, 30: 2, 40: 0}


def test_file_order_equals_key_order_on_sorted_tables(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    a = sorted(map(tuple, jobs.encode_diagnosis_file_order(spark, source).collect()))
    b = sorted(map(tuple, jobs.encode_diagnosis(spark, source).collect()))
    assert a == b


def test_positions_within_stay(spark, data_root):
    source = os.path.join(data_root, "odd")
    rows = jobs.sort_within_stay(spark, source).collect()
    per_stay = {}
    for r in rows:
        per_stay.setdefault(r[spec.STAY], []).append((r["position"], r[spec.OFFSET]))
    expected = jobs.restrict_to_cohort(spark, source).where(
        "itemname IN ('glucose', 'pH', 'FiO2')").count()
    assert len(rows) == expected
    for stay, items in per_stay.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1)), stay
        offsets = [o for _, o in items]
        known = [o for o in offsets if o is not None]
        assert known == sorted(known) and offsets[:len(known)] == known, stay
