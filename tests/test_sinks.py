"""Round trips of the table and per-stay writers, and the whole run's outputs."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from stayframe import jobs, spec
from stayframe.plans import extract as X
from stayframe.sources import sinks as S


def _events(spark):
    # Made-up events: stay 1 has null offsets and repeats, stay 2 a single row.
    rows = [(1, 30, "glucose", 1.0), (1, None, "pH", None), (1, -5, "pH", 7.1),
            (1, 30, "glucose", 1.0), (2, 0, "FiO2", 21.0), (1, 10, "glucose", None)]
    return spark.createDataFrame(rows, spec.EVENT_SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_per_stay_round_trip(spark, scratch_dir, fmt):
    path = os.path.join(scratch_dir, "events")
    events = _events(spark)
    S.write_per_stay(events, path, [spec.OFFSET], fmt, num_partitions=3)
    # Entries that are not stay folders are skipped on reading.
    os.makedirs(os.path.join(path, "notes"))
    with open(os.path.join(path, "README.txt"), "w") as fh:
        fh.write("not a stay\n")
    back = S.read_per_stay(spark, path, spec.EVENT_SCHEMA, fmt)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, events.collect()), key=repr)
    assert sorted(e for e in os.listdir(path) if not e.startswith(".")) == [
        "README.txt", "_SUCCESS", "notes", f"{spec.STAY}=1", f"{spec.STAY}=2"]


def test_per_stay_files_are_sorted_nulls_last(spark, scratch_dir):
    path = os.path.join(scratch_dir, "events")
    S.write_per_stay(_events(spark), path, [spec.OFFSET], num_partitions=3)
    files = sorted(glob.glob(os.path.join(path, f"{spec.STAY}=1", "*.parquet")))
    offsets = [o for f in files for o in pq.read_table(f).column(spec.OFFSET).to_pylist()]
    assert offsets == [-5, 10, 30, 30, None]


def test_stay_folders_in_a_local_folder_are_opened_by_tasks_alone(spark, scratch_dir):
    path = os.path.join(scratch_dir, "events")
    S.write_per_stay(_events(spark), path, [spec.OFFSET], num_partitions=3)
    # Hadoop would add a checksum file, and start a process for each of both.
    files = [f for stay in (1, 2) for f in os.listdir(os.path.join(path, f"{spec.STAY}={stay}"))]
    assert files and all(f.startswith("part-") and f.endswith(".parquet") for f in files)
    back = S.read_per_stay(spark, path, spec.EVENT_SCHEMA)
    assert back.inputFiles() == [] and back.count() == 6


def test_only_texts_of_stay_folders_have_dictionaries(spark, scratch_dir):
    path = os.path.join(scratch_dir, "events")
    S.write_per_stay(_events(spark), path, [spec.OFFSET], num_partitions=3)
    for file in glob.glob(os.path.join(path, f"{spec.STAY}=*", "*.parquet")):
        group = pq.read_metadata(file).row_group(0)
        columns = [group.column(i) for i in range(group.num_columns)]
        assert {c.path_in_schema: c.has_dictionary_page for c in columns} == {
            spec.OFFSET: False, spec.NAME: True, spec.VALUE: False}


def test_rewrite_leaves_no_stale_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "events")
    S.write_per_stay(_events(spark), path, [spec.OFFSET])
    S.write_per_stay(_events(spark).where(f"{spec.STAY} = 2"), path, [spec.OFFSET])
    back = S.read_per_stay(spark, path, spec.EVENT_SCHEMA)
    assert [tuple(r) for r in back.collect()] == [(2, 0, "FiO2", 21.0)]


def test_combine_reads_missing_columns_as_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "series")
    schema = spec.feature_schema()
    full = spark.createDataFrame([tuple([1, 0] + [1.0] * 14 + [1] * 4 + [170.0, 0, 80.0, 0, 100, 0])],
                                 schema)
    S.write_per_stay(full, path, [spec.OFFSET])
    # A second stay written later without the ph column.
    later = full.withColumn(spec.STAY, full[spec.STAY] + 1).drop("ph")
    later.write.mode("append").partitionBy(spec.STAY).parquet(path)
    back = X.combine_series(spark, path)
    got = {r[spec.STAY]: r["ph"] for r in back.collect()}
    assert got == {1: 1.0, 2: None} and back.schema == schema


def test_whole_run_outputs(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "run")
    first = X.extract_hourly_dataset(spark, source, out)
    features = jobs.hourly_features(spark, source)
    rows = sorted(map(tuple, features.collect()))
    assert sorted(map(tuple, first.features.collect())) == rows
    assert first.accepted_stays == features.select(spec.STAY).distinct().count()
    accepted = {f"{spec.STAY}={r[0]}" for r in features.select(spec.STAY).distinct().collect()}
    for name in ("statics", "lab", "nurse", "series"):
        folders = {d for d in os.listdir(os.path.join(out, name)) if d.startswith(spec.STAY)}
        assert folders <= accepted, name
        if name in ("statics", "series"):
            assert folders == accepted, name
    stays = S.read_table_back(spark, os.path.join(out, "stays"), X.STAY_TABLE_SCHEMA)
    assert stays.count() == first.cohort_stays and len(stays.columns) == 13
    summary = spark.read.parquet(os.path.join(out, "summary")).collect()
    assert [tuple(r) for r in summary] == [(first.accepted_stays, first.cohort_stays)]
    lab = S.read_per_stay(spark, os.path.join(out, "lab"), spec.EVENT_SCHEMA)
    kept = jobs.lab_events(spark, source).join(features, spec.STAY, "left_semi").select(*lab.columns)
    assert lab.exceptAll(kept).isEmpty() and kept.exceptAll(lab).isEmpty()
    # A second run into the same place replaces everything: same rows, no doubles.
    second = X.extract_hourly_dataset(spark, source, out)
    assert sorted(map(tuple, second.features.collect())) == rows
    series = S.read_per_stay(spark, os.path.join(out, "series"), spec.feature_schema())
    assert sorted(map(tuple, series.collect())) == rows


def test_pruning_exports_accepted_stays_only(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    kept = {r[0] for r in jobs.prune_stays(spark, source, scratch_dir).select(spec.STAY).collect()}
    rejected = {r[0] for r in jobs.rejected_stays(spark, source).select(spec.STAY).collect()}
    exported = {r[0] for r in X.read_exported_events(spark, scratch_dir).select(spec.STAY).distinct().collect()}
    assert exported == kept and rejected and not exported & rejected
    with pytest.raises(FileExistsError):
        jobs.prune_stays(spark, source, scratch_dir)
