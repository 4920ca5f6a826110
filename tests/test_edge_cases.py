"""Jobs on tables where nothing qualifies, keys that look missing, and interrupted streams."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stayframe import jobs, spec
from stayframe.sources import tables as R
from stayframe.streaming import jobs as stream

TABLES = ("patient", "lab", "nursecharting")


def _copy(spark, source: str, target: str, **changed) -> str:
    for name in TABLES:
        table = spark.read.parquet(R.table_path(source, name))
        changed.get(name, lambda df: df)(table).write.parquet(R.table_path(target, name))
    return target


@pytest.fixture()
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_sinks_without_any_row(spark, small, scratch_dir):
    no_events = _copy(spark, small, os.path.join(scratch_dir, "a"), lab=lambda df: df.limit(0), nursecharting=lambda df: df.limit(0))
    for job in (jobs.lab_partitioned_sink, jobs.nurse_partitioned_sink, jobs.partitioned_scan,
                jobs.series_partitioned_sink, jobs.combine_series):
        assert job(spark, no_events).count() == 0
    assert jobs.combine_series(spark, no_events).columns == list(spec.FEATURE_COLUMNS)
    no_stays = _copy(spark, small, os.path.join(scratch_dir, "b"), patient=lambda df: df.limit(0))
    assert jobs.stays_partitioned_sink(spark, no_stays).count() == 0


def test_person_keys_are_exact_text(spark, small, scratch_dir):
    # Made-up keys: two people whose keys read like missing values, one without a key.
    adults = jobs.filter_age(spark, small).orderBy(spec.STAY).limit(4).collect()
    keys = dict(zip([r[0] for r in adults], ["NA", "", "", None], strict=True))
    expr = F.col(spec.PERSON)
    for stay, key in keys.items():
        expr = F.when(F.col(spec.STAY) == stay, F.lit(key)).otherwise(expr)
    source = _copy(spark, small, scratch_dir, patient=lambda df: df.withColumn(spec.PERSON, expr))
    found = {r[0]: r[1] for r in jobs.filter_age(spark, source).collect()}
    assert {s: found[s] for s in keys} == keys
    counts = {r[0]: r[1] for r in jobs.stays_per_person(spark, source).collect()}
    assert counts["NA"] == 1 and counts[""] == 2 and None not in counts
    single = {r[0] for r in jobs.single_stay_patients(spark, source).collect()}
    cohort = {r[0] for r in jobs.build_cohort(spark, source).select(spec.STAY).collect()}
    assert single & set(keys) == cohort & set(keys) == {adults[0][0]}


def test_feature_stream_survives_stops_and_changes(spark, small, scratch_dir):
    lab_in, nurse_in = os.path.join(scratch_dir, "lab"), os.path.join(scratch_dir, "nurse")
    root = os.path.join(scratch_dir, "store")
    read = lambda name: spark.read.parquet(R.table_path(small, name))
    # The first batch has no item that is selected.
    read("lab").limit(1).withColumn("labname", F.lit("other")).write.parquet(lab_in)
    read("nursecharting").limit(1).withColumn("nursingchartcelltypevallabel", F.lit("other")).withColumn(
        "nursingchartcelltypevalname", F.lit("other")).write.parquet(nurse_in)
    patient = R.table_path(small, "patient")
    some = os.path.join(scratch_dir, "some_patients")
    spark.read.parquet(patient).where(F.col(spec.STAY) % 2 == 0).write.parquet(some)
    run = lambda path, buckets=4: stream.run_feature_stream(spark, path, lab_in, nurse_in, root, buckets=buckets)
    assert run(some).count() == 0
    # A stop while the applied statics are written leaves the folder without its mark.
    os.rename(os.path.join(root, "stays", "_SUCCESS"), os.path.join(scratch_dir, "mark"))
    read("lab").write.mode("append").parquet(lab_in)
    read("nursecharting").write.mode("append").parquet(nurse_in)
    half = run(some).count()
    final = run(patient)
    order = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert 0 < half < final.count() and order(final) == order(jobs.hourly_features(spark, small))
    with pytest.raises(ValueError, match="buckets"):
        run(patient, 8)


def test_funnel_accounts_for_every_stay(spark, small):
    rows = jobs.rejected_stays_by_reason(spark, small).collect()
    total = lambda column, *reasons: sum(r[column] for r in rows if not reasons or r.reason in reasons)
    rejected = jobs.rejected_stays(spark, small).groupBy("reason").count().collect()
    assert total("stays") == spark.read.parquet(R.table_path(small, "patient")).count()
    assert {r[0]: r[1] for r in rejected} == {r[0]: total("stays", r[0]) for r in rejected}
    assert total("bins", "accepted") == jobs.hourly_features(spark, small).count()
    assert total("stays", "accepted") == jobs.accepted_stay_count(spark, small).first()[0]
    assert all(r.length_band % 5 == 0 for r in rows)
