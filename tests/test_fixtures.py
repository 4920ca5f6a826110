"""Hand-derived cases for the cohort, the hourly rows and the imputation strategies.

The rows below are made up for the test; each expected value follows from the
rules by hand. They are written as CSV, so the CSV reader is exercised as well.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stayframe import spec
from stayframe.operators import cohort as C
from stayframe.operators import events as E
from stayframe.operators import quality as Q
from stayframe.plans import hourly as H
from stayframe.sources import tables as R

PATIENT_CSV = """\
patientunitstayid,uniquepid,gender,age,ethnicity,apacheadmissiondx,hospitaldischargeyear,hospitaldischargeoffset,admissionheight,hospitaladmitoffset,admissionweight,hospitaldischargestatus,unitdischargeoffset,unitdischargestatus,extra
1,A,Female,45,Asian,"Sepsis, pulmonary",2014,5000,165,-120,,Alive,2000,Alive,x
2,B,Male,> 89,Caucasian,Asthma,2014,5000,180,-120,80,Alive,2000,Alive,x
3,C,Male,,Caucasian,Asthma,2014,5000,180,-120,80,Alive,2000,Alive,x
4,D,Male,17,Other/Unknown,Asthma,2014,5000,180,-120,80,Alive,2000,Alive,x
5,D,Male,18,Other/Unknown,NA,2015,5000,17,-120,300,Expired,2000,,x
6,E,Female,60,Caucasian,Asthma,2014,5000,160,-120,60,Alive,2000,Alive,x
7,E,Female,61,Caucasian,Asthma,2015,5000,160,-120,60,Alive,2000,Alive,x
8,,Female,50,Caucasian,Asthma,2015,5000,160,-120,60,Alive,2000,Alive,x
9,F,Unknown,89,Hispanic,"Sepsis, pulmonary",2015,5000,,-120,70,,2000,Expired,x
"""

NURSE_CSV = """\
patientunitstayid,nursingchartoffset,nursingchartcelltypevallabel,nursingchartcelltypevalname,nursingchartvalue
1,-61,Heart Rate,Heart Rate,70
1,-30,Heart Rate,Heart Rate,80
1,10,Heart Rate,Heart Rate,100
1,10,Heart Rate,Heart Rate,90
1,50,Temperature,Temperature (F),98.6
1,70,Heart Rate,Heart Rate,60
1,110,Heart Rate,Heart Rate,400
1,130,Respiratory Rate,Respiratory Rate,20
1,130,Respiratory Rate,Respiratory Rate,abc
1,140,Arterial Line MAP (mmHg),Value," 65 "
1,150,Pain Score,Value,3
2,10,Heart Rate,Heart Rate,75
5,0,Non-Invasive BP,Non-Invasive BP Systolic,130
5,0,Invasive BP,Invasive BP Systolic,120
"""

LAB_CSV = """\
patientunitstayid,labresultoffset,labname,labresult
1,-61,glucose,200
1,20,sodium,140
1,70,bedside glucose,150
1,300,glucose,90
"""


@pytest.fixture()
def source(scratch_dir):
    for name, text in (("patient", PATIENT_CSV), ("nursecharting", NURSE_CSV), ("lab", LAB_CSV)):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as fh:
            fh.write(text)
    return scratch_dir


def _cohort(spark, source):
    return C.build_cohort(R.read_patient(spark, source, "csv"))


def test_cohort(spark, source):
    stays, dictionary = _cohort(spark, source)
    got = {r[0]: tuple(r[1:]) for r in stays.select(
        spec.STAY, "gender", "age", "ethnicity", "apacheadmissiondx",
        "hospitaldischargestatus", "unitdischargestatus").collect()}
    assert got == {1: (1, 45, 1, 0, 0, 0), 5: (2, 18, 0, 1, 1, 2), 9: (0, 89, 4, 0, 2, 1)}
    assert {r[0]: r[1] for r in dictionary.collect()} == {"Sepsis, pulmonary": 0, "nodx": 1}
    assert dict(stays.dtypes) == {c: spec.MODEL_TYPES[c].simpleString()
                                  for c in spec.STAY_COLUMNS}


def _hourly(spark, source, min_bins, strategy="normal"):
    stays, _ = _cohort(spark, source)
    model = C.select_model_columns(stays)
    lab = E.lab_events(R.read_lab(spark, source, "csv"))
    nurse = E.nurse_events(R.read_nurse(spark, source, "csv"))
    options = spec.SeriesOptions(min_bins=min_bins, strategy=strategy)
    return H.hourly_features(lab, nurse, model, options)


def test_hourly_rows(spark, source):
    rows = _hourly(spark, source, min_bins=1).orderBy(spec.STAY, spec.OFFSET).collect()
    cols = ["heart_rate", "glucose", "temperature_c", "map_mmhg", "respiratory_rate",
            "invasive_bp_systolic", "fio2", "admissionheight", "admissionweight"]
    got = [(r[spec.STAY], r[spec.OFFSET], *[round(r[c], 6) for c in cols]) for r in rows]
    assert got == [
        (1, -1, 70, 128, 36, 77, 19, 118, 15, 165, 81),
        (1, 0, 90, 150, 37, 77, 19, 118, 15, 165, 81),
        (1, 1, 350, 128, 36, 77, 19, 118, 15, 165, 81),
        (1, 2, 86, 90, 36, 65, 19, 118, 15, 165, 81),
        (5, 0, 86, 128, 36, 77, 19, 130, 15, 100, 250),
    ]


def test_default_gate_rejects_short_stays(spark, source):
    assert _hourly(spark, source, min_bins=15).count() == 0


def _glucose_after(spark, source, strategy):
    stays, _ = _cohort(spark, source)
    model = C.select_model_columns(stays)
    hourly = H.hourly_rows(E.lab_events(R.read_lab(spark, source, "csv")),
                           E.nurse_events(R.read_nurse(spark, source, "csv")), model)
    stay1 = hourly.where(F.col(spec.STAY) == 1)
    filled = Q.impute(stay1, strategy)
    return [r[0] for r in filled.orderBy(spec.OFFSET).select("glucose").collect()]


@pytest.mark.parametrize("strategy, expected", [
    ("zero", [0, 150, 0, 90]),
    ("forward", [128, 150, 150, 90]),
    ("back", [150, 150, 90, 90]),
    ("normal", [128, 150, 128, 90]),
])
def test_imputation(spark, source, strategy, expected):
    assert _glucose_after(spark, source, strategy) == expected


@pytest.mark.parametrize("name", ["Zero", "mean", ""])
def test_unknown_strategy_fails(spark, source, name):
    with pytest.raises(ValueError):
        _glucose_after(spark, source, name)


def test_length_gate_bounds(spark):
    rows = [(s, b) for s, n in ((1, 14), (2, 15), (3, 200), (4, 201)) for b in range(n)]
    hourly = spark.createDataFrame(rows, f"{spec.STAY} long, {spec.OFFSET} long")
    kept = Q.filter_series_length(hourly).orderBy(spec.STAY).collect()
    assert [(r[0], r[1]) for r in kept] == [(2, 15), (3, 200)]
    gated = Q.gate_series_length(hourly).select(spec.STAY).distinct().collect()
    assert sorted(r[0] for r in gated) == [2, 3]


def test_unknown_name_under_listed_label_makes_rows_not_columns(spark):
    # Made-up events: one stay, an item name outside the catalogue at its own minute.
    events = spark.createDataFrame(
        [(1, 0, "Heart Rate Source", None), (1, 5, "glucose", 100.0),
         (1, 9, "Heart Rate", 80.0)],
        spec.EVENT_SCHEMA,
    )
    from stayframe.operators import timeseries as TS

    wide = TS.events_to_timeseries(events)
    assert wide.count() == 3 and "heart_rate_source" not in wide.columns
    shifted = TS.lead_columns(wide).orderBy(spec.OFFSET).collect()
    assert [r["glucose"] for r in shifted] == [100.0, None, None]
