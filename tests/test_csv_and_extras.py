"""CSV extracts give what the Parquet tables give, and further variables come on request."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stayframe import jobs, spec
from stayframe.sources import sinks as S


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def extracts(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extracts"))
    read = lambda name: spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet"))
    patient = read("patient").repartition(1).sortWithinPartitions(F.desc(spec.STAY))
    S.write_table(patient, f"{folder}/patient.csv", "csv")
    S.write_table(read("lab"), f"{folder}/lab.csv", "csv")
    S.write_table(read("nursecharting"), f"{folder}/nurseCharting.csv", "csv")
    return folder


def test_csv_run_equals_parquet_run(spark, data_root, extracts, scratch_dir):
    found = jobs.hourly_features_csv(spark, extracts, scratch_dir)
    assert _rows(found) == _rows(jobs.hourly_features(spark, os.path.join(data_root, "odd")))
    assert sorted(os.listdir(scratch_dir)) == ["features", "stays", "summary"]


def test_csv_cohort_codes_diagnoses_in_file_order(spark, data_root, extracts, scratch_dir):
    found = jobs.build_cohort_csv(spark, extracts, scratch_dir)
    expected = jobs.build_cohort(spark, os.path.join(data_root, "odd"))
    assert _rows(found.drop("apacheadmissiondx")) == _rows(expected.drop("apacheadmissiondx"))
    codes = [r[0] for r in found.orderBy(F.desc(spec.STAY)).select("apacheadmissiondx").collect()]
    assert list(dict.fromkeys(codes)) == list(range(len(set(codes))))


def test_text_survives_csv(spark, scratch_dir):
    # Made-up texts that a careless writer or reader would change.
    texts = [" outer ", 'say "so", then', "two\nlines", "a\rb", "a\r\nb", "back\\slash", "\\", '"', "#", "tab\t"]
    path = os.path.join(scratch_dir, "texts.csv")
    S.write_table(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), path, "csv")
    back = S.read_raw(spark, path, "csv")
    assert [r.text for r in back.orderBy(F.col("n").cast("int")).collect()] == texts


def test_extra_variables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    plain = jobs.hourly_features(spark, odd)
    assert _rows(jobs.hourly_features_extended(spark, odd, (), ())) == _rows(plain)

    # One made-up stay with a CVP reading each hour and nothing else but one lactate.
    model = spark.createDataFrame([(1, *[1] * 10)], ", ".join(
        f"{c} {spec.MODEL_TYPES[c].simpleString()}" if c not in ("admissionheight", "admissionweight") else f"{c} int"
        for c in spec.MODEL_COLUMNS))
    nurse = spark.createDataFrame(
        [(1, 60 * h, "CVP", "Value", str(h)) for h in range(15)], spec.NURSE_SCHEMA)
    lab = spark.createDataFrame([(1, 90, "lactate", "2.5")], spec.LAB_SCHEMA)
    options = spec.SeriesOptions(extra_labs=("lactate",), extra_labels=("CVP",))
    rows = jobs.H.hourly_features(
        jobs.E.lab_events(lab, spec.LAB_ITEMS + ("lactate",)), jobs.E.nurse_events(nurse, spec.NURSE_LABELS + ("CVP",)),
        model, options).orderBy(spec.OFFSET).collect()
    # The second hour's latest row has no CVP, so it takes the hour's mean.
    assert [r.cvp for r in rows] == [float(h) for h in range(15)]
    assert [r.lactate for r in rows] == [None, 2.5] + [None] * 13
    assert rows[0].heart_rate == spec.NORMAL_VALUES["heart_rate"]
