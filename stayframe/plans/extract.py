"""Whole run: raw tables to the cohort table, per-stay exports and the feature table.

Layout under the output folder::

    stays/                               13-column table of every cohort stay
    features/                            combined hourly feature table
    summary/                             one row: accepted stays and cohort stays
    statics/patientunitstayid=<id>/      model statics of each accepted stay
    lab/patientunitstayid=<id>/          cleaned lab events, sorted by offset
    nurse/patientunitstayid=<id>/        cleaned charting events, sorted by offset
    series/patientunitstayid=<id>/       hourly feature rows, sorted by hour

The cohort table is written first and read back. This cuts the lineage, so
later stages start from stored rows rather than recomputing the cohort, and it
gives Spark file statistics for its join choices. The cohort's cleaned events are
stored for the time of the run, as features and exports both read them. The feature
table is written next, which also counts the accepted stays, and read back; the per-stay
exports come from it. Exports of stays without an accepted series are pruned by a semi-join
before they are written, so no folder has to be deleted afterwards. Every write
replaces its folder, so a rerun after a stop ends with the same outputs and no
duplicated or stale rows.
"""

from __future__ import annotations

import os
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe import spec
from stayframe.operators import cohort as C
from stayframe.operators import events as E
from stayframe.operators import quality as Q
from stayframe.plans import hourly as H
from stayframe.plans.storage import materialize, stored
from stayframe.sources import sinks as S
from stayframe.sources import tables as R

STAY_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, spec.MODEL_TYPES[c]) for c in spec.STAY_COLUMNS]
)
MODEL_SCHEMA = T.StructType(
    [T.StructField(c, spec.MODEL_TYPES[c]) for c in spec.MODEL_COLUMNS]
)


@dataclass
class ExtractResult:
    """Outputs of a whole run."""

    features: DataFrame
    accepted_stays: int
    cohort_stays: int
    output_dir: str

    def path(self, name: str) -> str:
        return os.path.join(self.output_dir, name)


def read_exported_events(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Lab and nurse events of every stay folder under ``root``, as one log."""
    parts = []
    for name in ("lab", "nurse"):
        path = os.path.join(root, name)
        if S.path_exists(spark, path):
            parts.append(S.read_per_stay(spark, path, spec.EVENT_SCHEMA, fmt))
    if not parts:
        return spark.createDataFrame([], spec.EVENT_SCHEMA)
    return E.union_events(*parts)


def combine_series(spark: SparkSession, series_dir: str, fmt: str = "parquet") -> DataFrame:
    """Stack every stay's exported hourly rows by name; absent columns read as null."""
    return S.read_per_stay(spark, series_dir, spec.feature_schema(), fmt, allow_missing=True)


def extract_hourly_dataset(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    source_format: str = "parquet",
    export_format: str = "parquet",
    options: spec.SeriesOptions = spec.SeriesOptions(),
    per_stay: bool = True,
) -> ExtractResult:
    """Run cohort, cleaning and series stages over whole tables and write all outputs.

    Without ``per_stay`` only the cohort and the feature table are written.
    """
    def out(name: str) -> str:
        return os.path.join(output_dir, name)

    patients = R.read_patient(spark, source_dir, source_format)
    stays, _ = C.build_cohort(patients, materialize=materialize)
    S.write_table(stays, out("stays"), export_format)
    stays = S.read_table_back(spark, out("stays"), STAY_TABLE_SCHEMA, export_format)
    model = C.select_model_columns(stays)

    lab = E.lab_events(R.read_lab(spark, source_dir, source_format), spec.LAB_ITEMS + options.extra_labs)
    nurse = E.nurse_events(R.read_nurse(spark, source_dir, source_format), spec.NURSE_LABELS + options.extra_labels)
    with ExitStack() as scratch:
        if per_stay:
            # Both the features and the exports need the events: the raw logs are read once.
            lab = scratch.enter_context(stored(E.restrict_to_cohort(lab, model), "lab-events"))
            nurse = scratch.enter_context(stored(E.restrict_to_cohort(nurse, model), "nurse-events"))
        accepted_stays = Observation()
        features = H.hourly_features(lab, nurse, model, options, accepted_stays)
        S.write_table(features, out("features"), export_format)
        features = S.read_table_back(
            spark, out("features"), spec.feature_schema(options.variable_columns), export_format)

        result = ExtractResult(features, accepted_stays.get[Q.ACCEPTED], stays.count(), output_dir)
        counts = [(result.accepted_stays, result.cohort_stays)]
        S.write_table(spark.createDataFrame(counts, "accepted_stays long, cohort_stays long"),
                      out("summary"), export_format)
        if per_stay:
            # One row per accepted stay, stored once: the three size checks of the
            # pruning semi-joins then read a small table.
            accepted = materialize(features.select(spec.STAY).distinct(), "accepted-stays")
            S.write_per_stay(Q.prune_stays(model, accepted), out("statics"),
                             ["hospitaladmitoffset"], export_format)
            for name, events in (("lab", lab), ("nurse", nurse)):
                S.write_per_stay(Q.prune_stays(events, accepted), out(name), [spec.OFFSET], export_format)
            S.write_per_stay(features, out("series"), [spec.OFFSET], export_format)
    return result
