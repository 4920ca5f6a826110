"""A dataset that is brought up to date with one delivery of extracts after another.

Under the dataset's root lie the stay rows of each delivery, its cleaned events, the
diagnosis dictionary, the 13-column stay table and the feature table. A delivery replaces
only what it wrote itself, so applying it again, or after a stop, changes nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stayframe import spec
from stayframe.operators import cohort as C
from stayframe.operators import events as E
from stayframe.plans.storage import materialize
from stayframe.sources import sinks as S
from stayframe.sources import tables as R
from stayframe.streaming.jobs import DEFAULT_BUCKETS, FeatureRefresh, read_feature_store

DICTIONARY_SCHEMA = "label string, code int"


def grow_dictionary(cohort: DataFrame, path: str) -> DataFrame:
    """The diagnosis dictionary stored at ``path``, after the cohort's new labels were added.

    Rows are only ever appended: a code that was given out never changes, also if no stay
    has its label any more. New labels follow in the order of their smallest stay key.
    """
    spark = cohort.sparkSession
    known = None
    if S.is_written(spark, path):
        known = spark.read.schema(DICTIONARY_SCHEMA).parquet(path)
    # Stored before it is appended, as it reads the folder that it goes to.
    added = materialize(C.diagnosis_dictionary(cohort, known=known), "new-labels")
    added.write.mode("append").parquet(path)
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(path)


def apply_delivery(
    spark: SparkSession, root: str, delivery: int, patients: DataFrame, lab: DataFrame, nurse: DataFrame,
    buckets: int = DEFAULT_BUCKETS, options: spec.SeriesOptions = spec.SeriesOptions(),
) -> DataFrame:
    """Add a delivery's raw rows to the dataset under ``root``; returns its feature table.

    Only groups of stays with new events or changed statics are computed again. Stays that
    leave the cohort, as their person gets a second stay, leave both tables.
    """
    stored = os.path.join(root, "patients")
    S.write_table(R.bind(patients, spec.PATIENT_SCHEMA), os.path.join(stored, f"delivery={delivery}"))
    everyone = spark.read.schema(spec.PATIENT_SCHEMA).parquet(os.path.join(stored, "delivery=*"))
    stays, _ = C.build_cohort(
        R.bind(everyone, spec.PATIENT_SCHEMA, null_tokens=True, exact=(spec.PERSON,)), materialize=materialize,
        dictionary_of=lambda cohort: grow_dictionary(cohort, os.path.join(root, "dictionary")))
    refresh = FeatureRefresh(root, C.select_model_columns(stays), buckets, options)
    events = E.union_events(E.lab_events(R.bind(lab, spec.LAB_SCHEMA)), E.nurse_events(R.bind(nurse, spec.NURSE_SCHEMA)))
    refresh(events, delivery)
    refresh.apply_statics(stays)
    if not S.path_exists(spark, refresh.features_dir):
        return spark.createDataFrame([], spec.feature_schema(options.variable_columns))
    return read_feature_store(spark, root)
