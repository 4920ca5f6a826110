"""A dataset that takes up one delivery after another."""

from __future__ import annotations

import os

from stayframe import jobs, spec
from stayframe.sources import tables as R
from stayframe.streaming.deliveries import apply_delivery


def test_deliveries_end_with_the_features_of_all_rows_and_keep_codes(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    patients, lab, nurse = (R.read_raw(spark, R.table_path(source, name)) for name in ("patient", "lab", "nursecharting"))
    deliver = lambda n, chosen, late: apply_delivery(
        spark, scratch_dir, n, patients.where(chosen), lab.where(f"{spec.STAY} % 3 = {n}"), nurse.where(late), buckets=4)
    codes = lambda: dict(map(tuple, spark.read.parquet(os.path.join(scratch_dir, "dictionary")).collect()))
    rows = lambda df: sorted(map(tuple, df.drop("apacheadmissiondx").collect()))

    # The later half of the stays comes first, so that labels appear in another order.
    middle = patients.approxQuantile(spec.STAY, [0.5], 0)[0]
    deliver(0, f"{spec.STAY} > {middle}", "nursingchartid % 2 = 0")
    first = codes()
    deliver(1, f"{spec.STAY} <= {middle}", "false")
    last = deliver(2, "false", "nursingchartid % 2 = 1")
    expected = jobs.hourly_features(spark, source)
    assert rows(last) == rows(expected) and last.columns == expected.columns
    grown = codes()
    assert first.items() < grown.items() and sorted(grown.values()) == list(range(len(grown)))
    label_of = {code: label for label, code in jobs.diagnosis_dictionary(spark, source).collect()}
    key = (spec.STAY, spec.OFFSET, "apacheadmissiondx")
    assert sorted(map(tuple, last.select(*key).collect())) == sorted((s, o, grown[label_of[c]]) for s, o, c in expected.select(*key).collect())

    again = deliver(2, "false", "nursingchartid % 2 = 1")
    assert rows(again) == rows(expected) and codes() == grown


def test_long_labels_are_not_broadcast(spark):
    from stayframe.plans.joins import lookup

    table = spark.createDataFrame([(f"{i}" * 400, i) for i in range(20)], "label string, code int")
    rows = table.select("label", "code").withColumnRenamed("code", "own")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    few, many = lookup(rows, table, "label", ["own"]), lookup(rows, table, "label", ["own"], broadcast_max_bytes=5000)
    assert "strategy=broadcast" in plan(few) and "strategy=broadcast" not in plan(many)
    assert few.where("own = code").count() == many.where("own = code").count() == 20
