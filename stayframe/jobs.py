"""Runnable jobs: each reads the raw tables of a source folder and returns a DataFrame.

A source folder holds ``patient``, ``lab`` and ``nursecharting`` (Parquet by
default). Every job is lazy except where it must write: sinks write to
``output_dir``, or, when none is given, to a fresh folder under the cluster's
``spark.checkpoint.dir``, and return the written data read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stayframe import spec
from stayframe.functions import values as V
from stayframe.operators import cohort as C
from stayframe.operators import events as E
from stayframe.operators import quality as Q
from stayframe.operators import timeseries as TS
from stayframe.plans import extract as X
from stayframe.plans import hourly as H
from stayframe.plans.storage import materialize, scratch_path, stored
from stayframe.sources import sinks as S
from stayframe.sources import tables as R
from stayframe.sources.exports import StayExports

EVENT_COLUMNS = spec.EVENT_SCHEMA.fieldNames()


# ---- inputs ----------------------------------------------------------------

def _patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.read_patient(spark, source_dir)


def _raw_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.read_table(spark, source_dir, "patient")


def _cohort(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return C.build_cohort(_patients(spark, source_dir), materialize=materialize)


def _cohort_in_file_order(spark: SparkSession, source_dir: str, fmt: str) -> DataFrame:
    patients = R.read_patient_in_file_order(spark, source_dir, fmt)
    return C.build_cohort(patients, order=("_file_path", "_row_index"), materialize=materialize)[0]


def _model(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.select_model_columns(_cohort(spark, source_dir)[0])


def _cohort_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stay keys of the cohort, without its codes.

    Coding never removes a stay, so the keys are those of the eligible stays; jobs
    that only restrict events to the cohort skip building the dictionary.
    """
    eligible = C.eligible_stays(_patients(spark, source_dir))
    return materialize(eligible.select(spec.STAY), "cohort-keys")


def _lab_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.lab_events(R.read_lab(spark, source_dir))


def _nurse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.nurse_events(R.read_nurse(spark, source_dir))


def _cohort_events(spark: SparkSession, source_dir: str) -> DataFrame:
    keys = _cohort_keys(spark, source_dir)
    return H.cohort_events(_lab_events(spark, source_dir), _nurse_events(spark, source_dir), keys)


def _wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.events_to_timeseries(_cohort_events(spark, source_dir))


def _shifted(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.lead_columns(_wide(spark, source_dir), ("glucose",))


def _kept_with_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.with_bin(TS.drop_empty_rows(_shifted(spark, source_dir)))


def _hourly_with_statics(spark: SparkSession, source_dir: str) -> DataFrame:
    model = _model(spark, source_dir)
    return H.hourly_rows(_lab_events(spark, source_dir), _nurse_events(spark, source_dir), model)


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or scratch_path(spark, name)


# ---- stay table and cohort -------------------------------------------------

def csv_scan(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Stay source bound by name to its declared types, missing tokens as null."""
    return R.read_table(spark, source_dir, "patient", fmt, null_tokens=True)


def select_stay_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.select_stay_columns(_raw_patients(spark, source_dir))


def select_model_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.select_model_columns(_raw_patients(spark, source_dir))


def normalize_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.normalize_age(_patients(spark, source_dir)).select(spec.STAY, "age")


def filter_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.filter_age(_patients(spark, source_dir)).select(spec.STAY, spec.PERSON, "age")


def stays_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.stays_per_person(C.filter_age(_patients(spark, source_dir)))


def single_stay_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    eligible = C.single_stay_patients(C.filter_age(_patients(spark, source_dir)))
    return eligible.select(spec.STAY, spec.PERSON)


def build_cohort(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The 11 model columns of the cohort; its 13-column table is written to ``stays``
    in ``output_dir`` if that is given."""
    stays, _ = _cohort(spark, source_dir)
    if output_dir:
        S.write_table(stays, os.path.join(output_dir, "stays"))
    return C.select_model_columns(stays)


def cohort_stay_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.cohort_stay_ids(_cohort_keys(spark, source_dir))


def encode_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).select(spec.STAY, "apacheadmissiondx")


def diagnosis_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cohort(spark, source_dir)[1]


def apply_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    patients = _patients(spark, source_dir)
    dictionary = _cohort(spark, source_dir)[1]
    return C.apply_dictionary(patients, dictionary).select(spec.STAY, "apacheadmissiondx")


def encode_diagnosis_file_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis codes by first appearance in the source files' row order."""
    return _cohort_in_file_order(spark, source_dir, "parquet").select(spec.STAY, "apacheadmissiondx")


def build_cohort_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The cohort of ``patient.csv``, with diagnosis codes by first appearance in the file.

    Writes the 13-column table as CSV and returns its 11 model columns.
    """
    path = os.path.join(_out(spark, output_dir, "cohort-csv"), "stays")
    S.write_table(_cohort_in_file_order(spark, source_dir, "csv"), path, "csv")
    return C.select_model_columns(S.read_table_back(spark, path, X.STAY_TABLE_SCHEMA, "csv"))


def _encoded(spark: SparkSession, source_dir: str, column: str, fn) -> DataFrame:
    return _patients(spark, source_dir).select(spec.STAY, fn(column).alias(column))


def encode_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return _encoded(spark, source_dir, "gender", V.encode_gender)


def encode_ethnicity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _encoded(spark, source_dir, "ethnicity", V.encode_ethnicity)


def encode_hospital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _encoded(spark, source_dir, "hospitaldischargestatus", V.encode_status)


def encode_unit_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _encoded(spark, source_dir, "unitdischargestatus", V.encode_status)


# ---- events ----------------------------------------------------------------

def select_lab_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.select_lab_columns(R.read_lab(spark, source_dir))


def rename_lab_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.rename_lab_columns(E.select_lab_columns(R.read_lab(spark, source_dir)))


def filter_lab_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.filter_lab_items(E.select_lab_columns(R.read_lab(spark, source_dir)))


def unify_lab_names(spark: SparkSession, source_dir: str) -> DataFrame:
    lab = R.read_raw(spark, R.table_path(source_dir, "lab")).select("labid", "labname")
    named = E.unify_lab_names(E.filter_lab_items(lab), name_col="labname", out_col=spec.NAME)
    return named.select("labid", spec.NAME).distinct()


def lab_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lab_events(spark, source_dir)


def select_nurse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.select_nurse_columns(R.read_nurse(spark, source_dir))


def rename_nurse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.rename_nurse_columns(E.select_nurse_columns(R.read_nurse(spark, source_dir)))


def filter_nurse_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.filter_nurse_items(E.select_nurse_columns(R.read_nurse(spark, source_dir)))


def _raw_nurse_with_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.read_raw(spark, R.table_path(source_dir, "nursecharting")).select(
        "nursingchartid", "nursingchartcelltypevallabel", "nursingchartcelltypevalname",
        "nursingchartvalue",
    )


def unify_nurse_names(spark: SparkSession, source_dir: str) -> DataFrame:
    nurse = E.filter_nurse_items(_raw_nurse_with_id(spark, source_dir))
    named = E.unify_nurse_names(
        nurse, name_col="nursingchartcelltypevalname",
        label_col="nursingchartcelltypevallabel", out_col=spec.NAME,
    )
    return named.select("nursingchartid", spec.NAME).distinct()


def convert_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    nurse = _raw_nurse_with_id(spark, source_dir).where(
        F.col("nursingchartcelltypevalname") == spec.FAHRENHEIT_NAME
    )
    celsius = V.fahrenheit_to_celsius(V.parse_number("nursingchartvalue"))
    return nurse.select("nursingchartid", celsius.alias("celsius")).distinct()


def nurse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _nurse_events(spark, source_dir)


def drop_item_label(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled = E.nurse_events_labelled(R.read_nurse(spark, source_dir))
    return E.drop_item_label(labelled).select(*EVENT_COLUMNS)


def clean_numeric_values(spark: SparkSession, source_dir: str) -> DataFrame:
    lab = R.read_lab(spark, source_dir).select(F.col("labresult").alias("raw"))
    nurse = R.read_nurse(spark, source_dir).select(F.col("nursingchartvalue").alias("raw"))
    texts = lab.unionByName(nurse).where(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", V.parse_number("raw").alias("value"))


def union_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.union_events(_lab_events(spark, source_dir), _nurse_events(spark, source_dir))


def restrict_to_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    events = E.union_events(_lab_events(spark, source_dir), _nurse_events(spark, source_dir))
    return E.restrict_to_cohort(events, _cohort_keys(spark, source_dir))


def sort_within_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort lab events numbered per stay by offset, null offsets last."""
    lab = E.restrict_to_cohort(_lab_events(spark, source_dir), _cohort_keys(spark, source_dir))
    return TS.order_by_offset(lab).select(*EVENT_COLUMNS, "position")


# ---- wide rows and bins ----------------------------------------------------

def resolve_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.resolve_duplicates(_cohort_events(spark, source_dir))


def pivot_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.pivot_events(TS.resolve_duplicates(_cohort_events(spark, source_dir)))


def attach_stay_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.attach_stay_key(_cohort_events(spark, source_dir))


def pad_variables(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.pad_variables(_cohort_events(spark, source_dir))


def order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.order_events(_cohort_events(spark, source_dir)).select(*EVENT_COLUMNS, "position")


def events_to_timeseries(spark: SparkSession, source_dir: str) -> DataFrame:
    events = E.union_events(
        _nurse_events(spark, source_dir), _lab_events(spark, source_dir)
    ).where(F.col(spec.OFFSET).isNotNull())
    return H.cohort_wide_rows(events, _cohort_keys(spark, source_dir))


def lead_glucose(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shifted(spark, source_dir).select(spec.STAY, spec.OFFSET, "glucose")


def drop_empty_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.drop_empty_rows(_shifted(spark, source_dir))


def bin_index(spark: SparkSession, source_dir: str) -> DataFrame:
    lab = R.read_lab(spark, source_dir).select(F.col("labresultoffset").alias(spec.OFFSET))
    nurse = R.read_nurse(spark, source_dir).select(
        F.col("nursingchartoffset").alias(spec.OFFSET)
    )
    offsets = lab.unionByName(nurse).where(F.col(spec.OFFSET).isNotNull()).distinct()
    return TS.with_bin(offsets)


def fill_bin_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    filled = TS.fill_bin_mean(_kept_with_bins(spark, source_dir))
    return filled.select(spec.STAY, spec.OFFSET, spec.BIN, *spec.VARIABLE_COLUMNS)


def last_row_per_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.last_row_per_bin(_kept_with_bins(spark, source_dir))


def bin_timeseries(spark: SparkSession, source_dir: str) -> DataFrame:
    model = _model(spark, source_dir)
    return H.binned_rows(_lab_events(spark, source_dir), _nurse_events(spark, source_dir), model)


def hourly_vitals(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.hourly_vitals(_nurse_events(spark, source_dir))


# ---- hourly rows with statics ----------------------------------------------

def attach_statics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _hourly_with_statics(spark, source_dir)


def impute(spark: SparkSession, source_dir: str, strategy: str = "zero") -> DataFrame:
    return Q.impute(_hourly_with_statics(spark, source_dir), strategy)


def impute_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.impute_zero(_hourly_with_statics(spark, source_dir))


def impute_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.impute_forward(_hourly_with_statics(spark, source_dir))


def impute_backward(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.impute_backward(_hourly_with_statics(spark, source_dir))


def impute_normal(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.impute_normal(_hourly_with_statics(spark, source_dir))


def clip_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.clip_ranges(_hourly_with_statics(spark, source_dir))


def filter_series_length(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.filter_series_length(_hourly_with_statics(spark, source_dir))


def hourly_features(
    spark: SparkSession, source_dir: str, strategy: str = "normal", accepted: Observation | None = None,
) -> DataFrame:
    """Hourly feature rows of the accepted stays.

    The job that computes them also counts these stays: ``accepted.get`` has the number as
    ``accepted_stays``, and Spark's query listeners get it under the name ``series``.
    """
    model = _model(spark, source_dir)
    options = spec.SeriesOptions(strategy=strategy)
    return H.hourly_features(
        _lab_events(spark, source_dir), _nurse_events(spark, source_dir), model, options,
        accepted or Observation("series"),
    )


def hourly_features_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_features(spark, source_dir, strategy="forward")


def hourly_features_extended(
    spark: SparkSession, source_dir: str,
    extra_labs: tuple[str, ...] = ("creatinine", "lactate", "paO2", "platelets x 1000"),
    extra_labels: tuple[str, ...] = ("CVP",),
) -> DataFrame:
    """Hourly feature rows with further lab tests and charted items as variables."""
    options = spec.SeriesOptions(extra_labs=extra_labs, extra_labels=extra_labels)
    lab = E.lab_events(R.read_lab(spark, source_dir), spec.LAB_ITEMS + extra_labs)
    nurse = E.nurse_events(R.read_nurse(spark, source_dir), spec.NURSE_LABELS + extra_labels)
    return H.hourly_features(lab, nurse, _model(spark, source_dir), options)


def accepted_stay_count(spark: SparkSession, source_dir: str) -> DataFrame:
    accepted = Q.filter_series_length(_hourly_with_statics(spark, source_dir))
    return accepted.agg(F.count("*").alias("accepted_stays"))


def prune_stays(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Statics of the stays with an accepted series; only their events are exported.

    The exports ``lab`` and ``nurse`` must not exist yet.
    """
    root = _out(spark, output_dir, "pruned")
    for name in ("lab", "nurse"):
        if S.path_exists(spark, os.path.join(root, name)):
            raise FileExistsError(os.path.join(root, name))
    model = _model(spark, source_dir)
    with stored(E.restrict_to_cohort(_lab_events(spark, source_dir), model), "lab-events") as lab, \
            stored(E.restrict_to_cohort(_nurse_events(spark, source_dir), model), "nurse-events") as nurse:
        # Stored, as size checks and joins both read it.
        accepted = materialize(
            Q.filter_series_length(H.hourly_rows(lab, nurse, model)).select(spec.STAY).distinct(), "accepted-stays")
        for name, events in (("lab", lab), ("nurse", nurse)):
            S.write_per_stay(Q.prune_stays(events, accepted), os.path.join(root, name), [spec.OFFSET])
    return Q.prune_stays(model, accepted)


def prune_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exported rows of each stay that is left after an export tree lost the rejected stays.

    The tree has statics, lab and charting events of the whole cohort, and the hourly rows of
    accepted stays. It is written first; what is to go follows from its folders alone.
    """
    exports = StayExports(spark)
    model = _model(spark, source_dir)
    exports.write("statics", model, ["hospitaladmitoffset"])
    with stored(E.restrict_to_cohort(_lab_events(spark, source_dir), model), "lab-events") as lab, \
            stored(E.restrict_to_cohort(_nurse_events(spark, source_dir), model), "nurse-events") as nurse:
        exports.write("lab", lab, [spec.OFFSET])
        exports.write("nurse", nurse, [spec.OFFSET])
        exports.write("series", H.hourly_features(lab, nurse, model), [spec.OFFSET])
    exports.prune(by="series")
    left = exports.read("statics", X.MODEL_SCHEMA).select(spec.STAY)
    for name, schema in (("lab", spec.EVENT_SCHEMA), ("nurse", spec.EVENT_SCHEMA), ("series", spec.feature_schema())):
        column = "hourly_rows" if name == "series" else f"{name}_rows"
        rows = exports.read(name, schema).groupBy(spec.STAY).agg(F.count("*").alias(column))
        left = left.join(rows, spec.STAY, "left").na.fill(0, [column])
    return left


def rejected_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    model = _model(spark, source_dir)
    hourly = H.hourly_rows(_lab_events(spark, source_dir), _nurse_events(spark, source_dir), model)
    return Q.rejected_stays(model, hourly)


def rejected_stays_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel from all stays to accepted series: stays per reason and length band.

    Each stay has the first reason that holds. Bands are five hourly rows wide.
    """
    patients = C.normalize_age(_patients(spark, source_dir))
    adult = F.coalesce(F.col("age").between(spec.MIN_AGE, spec.MAX_AGE), F.lit(False))
    model = _model(spark, source_dir)
    hourly = H.hourly_rows(_lab_events(spark, source_dir), _nurse_events(spark, source_dir), model)
    bins = F.coalesce("n_bins", F.lit(0)).cast("long")
    reason = (
        F.when(~adult, "age_out_of_range")
        .when(F.col(spec.PERSON).isNull(), "no_person")
        .when(F.col("n_stays") > 1, "several_stays")
        .when(bins == 0, "no_events")
        .when(bins < spec.MIN_BINS, "too_few_bins")
        .when(bins > spec.MAX_BINS, "too_many_bins")
        .otherwise("accepted"))
    return (
        patients.join(C.stays_per_person(patients.where(adult)), spec.PERSON, "left")
        .join(Q.series_lengths(hourly), spec.STAY, "left")
        .select(reason.alias("reason"), bins.alias("bins"))
        .groupBy("reason", (F.floor(F.col("bins") / 5) * 5).cast("long").alias("length_band"))
        .agg(F.count("*").alias("stays"), F.sum("bins").alias("bins")))


# ---- sinks and read-back ---------------------------------------------------

def stays_sink(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    path = os.path.join(_out(spark, output_dir, "stays"), "stays")
    stays, _ = _cohort(spark, source_dir)
    S.write_table(stays, path)
    return S.read_table_back(spark, path, X.STAY_TABLE_SCHEMA)


def stays_partitioned_sink(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    path = os.path.join(_out(spark, output_dir, "stays-by-stay"), "statics")
    S.write_per_stay(_model(spark, source_dir), path, ["hospitaladmitoffset"])
    return S.read_per_stay(spark, path, X.MODEL_SCHEMA)


def _events_per_stay(
    spark: SparkSession, events: DataFrame, keys: DataFrame, output_dir: str | None,
    name: str,
) -> DataFrame:
    path = os.path.join(_out(spark, output_dir, f"{name}-by-stay"), name)
    S.write_per_stay(E.restrict_to_cohort(events, keys), path, [spec.OFFSET])
    return S.read_per_stay(spark, path, spec.EVENT_SCHEMA)


def lab_partitioned_sink(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    keys = _cohort_keys(spark, source_dir)
    return _events_per_stay(spark, _lab_events(spark, source_dir), keys, output_dir, "lab")


def nurse_partitioned_sink(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    keys = _cohort_keys(spark, source_dir)
    return _events_per_stay(spark, _nurse_events(spark, source_dir), keys, output_dir, "nurse")


def partitioned_scan(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the per-stay exports, then read every stay folder back as one event log."""
    root = _out(spark, output_dir, "exports")
    model = _model(spark, source_dir)
    S.write_per_stay(model, os.path.join(root, "statics"), ["hospitaladmitoffset"])
    for name, events in (("lab", _lab_events(spark, source_dir)),
                         ("nurse", _nurse_events(spark, source_dir))):
        S.write_per_stay(E.restrict_to_cohort(events, model), os.path.join(root, name),
                         [spec.OFFSET])
    return X.read_exported_events(spark, root)


def series_partitioned_sink(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    path = os.path.join(_out(spark, output_dir, "series-by-stay"), "series")
    S.write_per_stay(hourly_features(spark, source_dir), path, [spec.OFFSET])
    return S.read_per_stay(spark, path, spec.feature_schema())


def features_sink(
    spark: SparkSession, source_dir: str, output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    path = os.path.join(_out(spark, output_dir, "features"), "features")
    S.write_table(hourly_features(spark, source_dir), path, single_file=single_file)
    return S.read_table_back(spark, path, spec.feature_schema())


def combine_series(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every accepted stay's exported series back into one table."""
    root = _out(spark, output_dir, "series-combined")
    path = os.path.join(root, "series")
    S.write_per_stay(hourly_features(spark, source_dir), path, [spec.OFFSET])
    return X.combine_series(spark, path)


def extract_hourly_dataset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Whole run; returns the combined feature table as written."""
    result = X.extract_hourly_dataset(spark, source_dir, _out(spark, output_dir, "extract"))
    return result.features


def hourly_features_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hourly feature rows from CSV extracts; writes them and the cohort table as CSV."""
    result = X.extract_hourly_dataset(
        spark, source_dir, _out(spark, output_dir, "extract-csv"), "csv", "csv", per_stay=False)
    return result.features
