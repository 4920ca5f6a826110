"""Physical plan shape: pushdown, pruning, no Python, pre-aggregation before the stay shuffle."""

from __future__ import annotations

import os

from stayframe import jobs, modelling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_scans_push_item_filters_and_prune_columns(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.nurse_events(spark, source))
    assert "PushedFilters: [Or(In(nursingchartcelltypevalname" in plan
    assert "ReadSchema: struct<patientunitstayid:bigint,nursingchartoffset:bigint," in plan
    assert "nursingchartid" not in plan
    lab_plan = _plan(jobs.lab_events(spark, source))
    assert "In(labname, [FiO2,bedside glucose,glucose,pH])" in lab_plan
    assert "labresulttext" not in lab_plan


def test_features_plan_stays_in_the_jvm(spark, data_root):
    plan = _plan(jobs.hourly_features(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_events_are_reduced_before_the_stay_shuffle(spark, data_root):
    df = jobs.bin_timeseries(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    lines = text.splitlines()
    # The first exchange above the event scans is keyed by (stay, offset) and feeds a
    # partial aggregate, and only the reduced wide rows are shuffled by stay alone.
    pair = [i for i, line in enumerate(lines)
            if "Exchange hashpartitioning(patientunitstayid" in line and "itemoffset" in line]
    stay_only = [i for i, line in enumerate(lines)
                 if "Exchange hashpartitioning(patientunitstayid" in line
                 and "itemoffset" not in line]
    assert pair and stay_only and min(stay_only) < min(pair)
    assert "partial_max" in lines[min(pair) - 1]


def test_no_task_makes_the_wide_rows_of_a_whole_file(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for job in (jobs.hourly_vitals, jobs.events_to_timeseries, jobs.hourly_features):
        lines = _plan(job(spark, source)).splitlines()
        pair = min(i for i, line in enumerate(lines)
                   if "Exchange hashpartitioning(patientunitstayid" in line and "itemoffset" in line)
        # Adaptive execution merges partitions unless their number was asked for.
        assert "REPARTITION_BY_NUM" in lines[pair], job.__name__
        assert not any("partial_max(CASE" in line for line in lines[pair:]), job.__name__


def test_wide_rows_of_stays_stay_spread_over_all_partitions(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for job in (jobs.hourly_vitals, jobs.hourly_features, modelling.features_as_known):
        lines = [line for line in _plan(job(spark, source)).splitlines()
                 if "Exchange hashpartitioning(patientunitstayid" in line and "itemoffset" not in line]
        # Adaptive execution merges partitions unless their number was asked for.
        assert lines and "REPARTITION_BY_NUM" in lines[0], job.__name__


def test_salted_semi_join_equals_plain(spark):
    from pyspark.sql import functions as F

    from stayframe.plans.joins import keep_keys

    # Made-up events: stay 1 holds most rows, stay 9 is not a key, one offset is null.
    rows = [(1, i % 50, "glucose", float(i)) for i in range(400)]
    rows += [(2, 5, "pH", None), (9, 1, "FiO2", 21.0), (1, None, "pH", 7.0), (1, 3, "pH", 7.0)]
    events = spark.createDataFrame(rows, "patientunitstayid long, itemoffset long, "
                                         "itemname string, itemvalue double")
    keys = spark.createDataFrame([(1,), (2,), (3,)], "patientunitstayid long")
    spread = ["itemoffset", "itemname", "itemvalue"]
    salted = keep_keys(events, keys, "patientunitstayid", spread, broadcast_max_rows=0,
                       salt_buckets=8)
    plain = events.join(keys, "patientunitstayid", "left_semi")
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(
        map(tuple, plain.collect()), key=repr)
    assert salted.columns == events.columns
    salts = events.where("patientunitstayid = 1").select(
        F.pmod(F.xxhash64(*spread), F.lit(8)).alias("s")).distinct().count()
    assert salts == 8


def test_large_cohort_path_gives_the_same_wide_rows(spark, data_root):
    from stayframe import spec
    from stayframe.plans import hourly as H

    source = os.path.join(data_root, "odd")
    keys = jobs.build_cohort(spark, source).select(spec.STAY)
    events = jobs.union_events(spark, source).where(f"{spec.OFFSET} IS NOT NULL")
    small = H.cohort_wide_rows(events, keys)
    large = H.cohort_wide_rows(events, keys, broadcast_max_rows=0)
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(
        map(tuple, large.collect()), key=repr)
    # The cohort joins the reduced wide rows (an inner join above the aggregation);
    # it is not pushed below it as a semi-join on raw events.
    plan = large._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" not in plan and "Inner" in plan


def test_salted_lookup_codes_like_the_broadcast(spark, data_root):
    from stayframe.operators import cohort as C
    from stayframe.plans import joins
    from stayframe.sources import tables as R

    patients = R.read_patient(spark, os.path.join(data_root, "odd"))
    _, dictionary = C.build_cohort(patients)
    small = C.apply_dictionary(patients, dictionary).select("patientunitstayid", "apacheadmissiondx")
    large = joins.lookup(
        patients.withColumn("_label", C.diagnosis_label()),
        dictionary.withColumnRenamed("label", "_label"), "_label",
        ["patientunitstayid"], "left", broadcast_max_rows=0, salt_buckets=4,
    ).select("patientunitstayid", "code")
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    assert large.count() == patients.count()


def test_cohort_needs_no_sort_aggregate_and_two_stored_tables(spark, data_root):
    from stayframe.operators import cohort as C
    from stayframe.sources import tables as R

    stored = []

    def keep(df):
        stored.append(_plan(df))
        return df

    C.build_cohort(R.read_patient(spark, os.path.join(data_root, "sf0.001")), materialize=keep)
    assert len(stored) == 2
    assert not any("SortAggregate" in plan for plan in stored) and "HashAggregate" in stored[0]


def test_accepted_stays_are_counted_on_the_way(spark, data_root):
    from pyspark.sql import Observation

    source, accepted = os.path.join(data_root, "sf0.001"), Observation()
    features = jobs.hourly_features(spark, source, accepted=accepted)
    features.write.format("noop").mode("overwrite").save()
    assert accepted.get == {"accepted_stays": jobs.accepted_stay_count(spark, source).first()[0]}
    assert accepted.get["accepted_stays"] == features.select("patientunitstayid").distinct().count() > 0


def test_numbering_reads_each_log_once(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for job, logs in ((jobs.order_events, ("lab", "nursecharting")), (jobs.sort_within_stay, ("lab",))):
        numbered = job(spark, source)
        numbered.collect()
        plan = _plan(numbered).split("== Initial Plan ==")[0]
        assert [plan.count(f"{log}.parquet") for log in logs] == [1] * len(logs)
