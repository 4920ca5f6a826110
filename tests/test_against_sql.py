"""Jobs against their DuckDB statements on the same tables (nulls, repeats, dirty text)."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from stayframe import jobs, reference_sql, reports

QUERIES = [
    "csv_scan", "normalize_age", "build_cohort", "diagnosis_dictionary", "apply_dictionary",
    "stays_per_person", "lab_events", "nurse_events", "unify_nurse_names",
    "clean_numeric_values", "convert_temperature", "restrict_to_cohort",
    "resolve_duplicates", "pad_variables", "order_events", "events_to_timeseries",
    "fill_bin_mean", "bin_timeseries", "hourly_vitals", "impute_backward", "clip_ranges",
    "hourly_features", "hourly_features_forward", "rejected_stays", "accepted_stay_count",
    "prune_exports",
]
REPORTS = ["first_day_summary", "stay_event_profile", "feature_quality_report", "cohort_characteristics", "quarantine_events"]


def _norm(v):
    if isinstance(v, float) and not math.isinf(v):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    return v


def _rows(rows):
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rows)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    for table in ("patient", "lab", "nursecharting"):
        path = os.path.join(odd_dir, f"{table}.parquet")
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", QUERIES + REPORTS)
def test_job_matches_sql(spark, duck, odd_dir, name):
    result = getattr(reports if name in REPORTS else jobs, name)(spark, odd_dir)
    expected = duck.sql(reference_sql.reference_sql()[name])
    assert result.columns == expected.columns
    assert _rows(result.collect()) == _rows(expected.fetchall())
