"""Properties of the feature table that hold for any input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stayframe import jobs, spec
from stayframe.operators import cohort as C
from stayframe.operators import events as E
from stayframe.plans import hourly as H
from stayframe.sources import tables as R


def test_feature_table_invariants(spark, data_root):
    features = jobs.hourly_features(spark, os.path.join(data_root, "sf0.01"))
    rows = features.count()
    assert rows > 0
    assert features.select(spec.STAY, spec.OFFSET).distinct().count() == rows
    lengths = features.groupBy(spec.STAY).count()
    assert lengths.where(~F.col("count").between(spec.MIN_BINS, spec.MAX_BINS)).count() == 0
    for column, (lo, hi) in spec.BOUNDS.items():
        bad = features.where(F.col(column).isNull() | (F.col(column) < lo) | (F.col(column) > hi))
        assert bad.count() == 0, column


def test_a_stays_rows_depend_only_on_its_own_events(spark, data_root):
    source = os.path.join(data_root, "odd")
    patients = R.read_patient(spark, source)
    model = C.select_model_columns(C.build_cohort(patients)[0])
    lab = E.lab_events(R.read_lab(spark, source))
    nurse = E.nurse_events(R.read_nurse(spark, source))
    options = spec.SeriesOptions(min_bins=1)
    everyone = H.hourly_features(lab, nurse, model, options)
    chosen = [r[0] for r in everyone.select(spec.STAY).distinct().orderBy(spec.STAY).limit(3)
              .collect()]
    alone = H.hourly_features(lab.where(F.col(spec.STAY).isin(chosen)),
                              nurse.where(F.col(spec.STAY).isin(chosen)), model, options)
    expected = everyone.where(F.col(spec.STAY).isin(chosen))
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, expected.collect()))
