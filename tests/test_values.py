"""Scalar expressions: lenient parsing, age, codes, bins, clamping."""

from __future__ import annotations

import math

import pytest
from stayframe.functions import values as V


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


def test_parse_accepts_python_float_text(spark):
    got = _eval(spark, [" 65 ", "1e3", ".5", "+3", "1_000", "inf", "-Infinity", "1.", "7E-1",
                        "\t98.6\n", "1_0.2_5"], V.parse_number)
    assert got[:5] == [65.0, 1000.0, 0.5, 3.0, 1000.0]
    assert got[5] == math.inf and got[6] == -math.inf
    assert got[7:] == [1.0, 0.7, 98.6, 10.25]


def test_parse_rejects_other_text(spark):
    bad = ["", "nan", "NaN", "abc", ">100", "1,5", "1d", "1f", "0x1p3", "98.6F", "--", "1__0",
           "_1", "1_", "1._5", "NULL", "٤٥", "e5", "."]
    assert _eval(spark, bad + [None], V.parse_number) == [None] * (len(bad) + 1)


def test_age_rules(spark):
    got = _eval(spark, ["> 89", " 45", "45.5", "NA", "", None, "17", "89", "abc", "+30"],
                V.normalize_age)
    assert got == [90, 45, -1, -1, -1, -1, 17, 89, -1, 30]


def test_codes_are_exact_text(spark):
    assert _eval(spark, ["Female", "Male", "female", "Unknown", "", None], V.encode_gender) == [
        1, 2, 0, 0, 0, 0]
    assert _eval(spark, ["Asian", "African American", "Caucasian", "Hispanic",
                         "Native American", "Other/Unknown", None], V.encode_ethnicity) == [
        1, 2, 3, 4, 5, 0, 0]
    assert _eval(spark, ["Alive", "Expired", "alive", None], V.encode_status) == [0, 1, 2, 2]


def test_bins_truncate_toward_zero(spark):
    df = spark.createDataFrame([(o,) for o in [-61, -60, -59, 0, 59, 60, 119, 120]], "o long")
    got = [r[0] for r in df.select(V.bin_index("o")).collect()]
    assert got == [-1, -1, 0, 0, 0, 1, 1, 2]


def test_clamp_keeps_null(spark):
    got = _eval(spark, [None, 0.21, 40.0, 200.0, math.inf], lambda c: V.clamp(c, 15.0, 110.0),
                "double")
    assert got == [None, 15.0, 40.0, 110.0, 110.0]


def test_fahrenheit(spark):
    got = _eval(spark, [98.6, 32.0], V.fahrenheit_to_celsius, "double")
    assert got[0] == pytest.approx(37.0) and got[1] == 0.0


def test_missing_tokens(spark):
    got = _eval(spark, ["NA", "n/a", "#N/A", "", "na", " NA", "ok"], V.null_if_missing)
    assert got == [None, None, None, None, "na", " NA", "ok"]


def test_column_names():
    from stayframe import spec

    assert spec.column_name("MAP (mmHg)") == "map_mmhg"
    assert spec.column_name("Temperature (C)") == "temperature_c"
    assert len(set(spec.VARIABLE_COLUMNS)) == 14


def test_expressions_stay_native(spark):
    df = spark.createDataFrame([("1",)], "v string").select(V.parse_number("v").alias("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
