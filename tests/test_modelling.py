"""Model inputs against their DuckDB statements, hours worked out by hand, and the risk model's optimum."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stayframe import jobs, modelling, reference_sql, reports, spec


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return round(value, 6) + 0.0 if isinstance(value, float) else value


@pytest.mark.parametrize("name", ["features_as_known", "training_sequences"])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_matches_sql(spark, data_root, name, folder):
    source = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("patient", "lab", "nursecharting"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}/{table}.parquet')")
    result = getattr(modelling, name)(spark, source)
    expected = con.sql(reference_sql.reference_sql()[name])
    assert result.columns == expected.columns
    rows = sorted(map(_norm, result.collect()), key=lambda r: r[:2])
    assert rows == sorted(map(_norm, expected.fetchall()), key=lambda r: r[:2])
    assert rows


def test_values_show_once_they_are_entered(spark):
    events = spark.createDataFrame([
        (1, 10, "pH", 7.1, 10), (1, 10, "pH", 7.2, 130),  # a higher value of the same minute, entered in hour 3
        (1, 50, "pH", 7.3, 200),                          # entered in hour 4
        (1, 20, "pH", 7.9, 250),                          # an older minute, entered last
        (1, 60, "glucose", 90.0, 60), (1, 61, "glucose", 95.0, 61),
        (1, None, "glucose", 1.0, 0), (1, 0, "glucose", None, 0), (1, 0, "lactate", 1.0, 0), (3, 0, "pH", 7.0, 0),
    ], "patientunitstayid long, itemoffset long, itemname string, itemvalue double, entered long")
    stays = spark.createDataFrame([(1, 359), (2, 61), (4, 59)], "patientunitstayid long, unitdischargeoffset long")
    rows = modelling.latest_known(events, stays).select(spec.STAY, "hour", "ph", "glucose").collect()
    assert sorted(map(tuple, rows)) == [
        (1, 1, 7.1, 90.0), (1, 2, 7.1, 95.0), (1, 3, 7.2, 95.0), (1, 4, 7.3, 95.0), (1, 5, 7.3, 95.0), (2, 1, None, None)]


def test_later_stays_are_scaled_with_given_ranges(spark):
    rows = spark.createDataFrame(
        [(1, False, 100, 2, 1, 30.0, 5.0), (1, False, 100, 2, -1, 10.0, 5.0)],
        f"{spec.STAY} long, training boolean, unitdischargeoffset long, hospitaldischargestatus int, itemoffset long, a double, b double")
    ranges = [Row(feature="a", minimum=10.0, maximum=20.0), Row(feature="b", minimum=4.0, maximum=4.0)]
    row = modelling.to_sequences(rows, ranges, length=3).first()
    assert tuple(row) == (1, False, 2, [[0.0, 0.0], [2.0, 0.0], [0.0, 0.0]], [-1, 1], [160, 40], None)


def test_risk_is_the_penalized_optimum(spark, data_root):
    """Newton's method on features put together here gives the same risks."""
    source = os.path.join(data_root, "sf0.01")
    means = {(r[spec.STAY], spec.column_name(r.variable)): r.mean for r in reports.first_day_summary(spark, source).collect()}
    years = {r[spec.STAY]: r.hospitaldischargeyear for r in jobs.select_stay_columns(spark, source).collect()}
    stays = {r[spec.STAY]: r for r in jobs.build_cohort(spark, source).collect()}

    def value(stay, column):
        mean = means[stay, column]
        low, high = spec.BOUNDS[column]
        return min(max(spec.NORMAL_VALUES[column] if mean is None else mean, low), high)

    x = np.array([[r.age, *[value(s, c) for c in spec.VARIABLE_COLUMNS]] for s, r in stays.items()], float)
    died = np.array([r.hospitaldischargestatus for r in stays.values()])
    training = np.array([years[s] <= 2014 for s in stays]) & (died < 2)
    spread = x[training].std(axis=0, ddof=1)
    x = ((x - x[training].mean(axis=0)) / np.where(spread > 0, spread, 1))[:, spread > 0]
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.full(x.shape[1], 2 * modelling.PENALTY)
    penalty[0] = 0
    weights, n = np.zeros(x.shape[1]), training.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-x[training] @ weights))
        slope = x[training].T @ (p - died[training]) / n + penalty * weights
        weights -= np.linalg.solve((x[training].T * (p * (1 - p))) @ x[training] / n + np.diag(penalty), slope)
    expected = dict(zip(stays, 1 / (1 + np.exp(-x @ weights))))

    rows = modelling.mortality_risk(spark, source).collect()
    assert len(rows) == len(stays) > 0
    assert {r[spec.STAY]: r.training for r in rows} == dict(zip(stays, training.tolist()))
    assert max(abs(r.risk - expected[r[spec.STAY]]) for r in rows) < 1e-6
    assert all(r.died == (None if stays[r[spec.STAY]].hospitaldischargestatus == 2 else stays[r[spec.STAY]].hospitaldischargestatus) for r in rows)


def test_without_both_outcomes_or_training_stays(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    for table in ("lab", "nursecharting"):
        os.symlink(f"{source}/{table}.parquet", f"{scratch_dir}/{table}.parquet")
    alive = spark.read.parquet(f"{source}/patient.parquet").withColumn("hospitaldischargestatus", F.lit("Alive"))
    alive.write.parquet(f"{scratch_dir}/patient.parquet")
    assert {r.risk for r in modelling.mortality_risk(spark, scratch_dir).collect()} == {0.0}

    late = alive.withColumn("hospitaldischargeyear", F.lit(modelling.LAST_TRAINING_YEAR + 1))
    late.write.parquet(f"{scratch_dir}/late/patient.parquet")
    for table in ("lab", "nursecharting"):
        os.symlink(f"{source}/{table}.parquet", f"{scratch_dir}/late/{table}.parquet")
    assert {r.risk for r in modelling.mortality_risk(spark, f"{scratch_dir}/late").collect()} == {None}
    assert modelling.training_sequences(spark, f"{scratch_dir}/late").collect() == []
