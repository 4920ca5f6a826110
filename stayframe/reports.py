"""Reports on the cohort and its data: one function per report, from a source folder.

They show what cleaning and the length gate cost before a model is trained.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe import spec
from stayframe.functions import values as V
from stayframe.operators import cohort as C
from stayframe.operators import events as E
from stayframe.operators import quality as Q
from stayframe.operators import timeseries as TS
from stayframe.plans import hourly as H
from stayframe.plans.joins import lookup
from stayframe.plans.storage import materialize
from stayframe.sources import tables as R

DAY_MINUTES = 24 * 60


def _cohort_and_events(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    stays, _ = C.build_cohort(R.read_patient(spark, source_dir), materialize=materialize)
    lab, nurse = E.lab_events(R.read_lab(spark, source_dir)), E.nurse_events(R.read_nurse(spark, source_dir))
    return C.select_model_columns(stays), lab, nurse


def _in_range() -> Column:
    """Each event's value, clamped to the range of its variable."""
    clamped = [
        F.when(F.col(spec.NAME) == v, V.clamp(spec.VALUE, *spec.BOUNDS[spec.column_name(v)]))
        for v in spec.VARIABLES]
    return F.coalesce(*clamped)


def first_day_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort stay and variable: number, range, mean and last of the first day's values.

    The day starts with the admission to the unit. Variables that weren't measured have
    a row too.
    """
    return summarize_first_day(*_cohort_and_events(spark, source_dir))


def summarize_first_day(model: DataFrame, lab: DataFrame, nurse: DataFrame) -> DataFrame:
    """:func:`first_day_summary` of stays and events that are at hand."""
    resolved = TS.resolve_duplicates(H.cohort_events(lab, nurse, model))
    measured = resolved.where(
        F.col(spec.OFFSET).between(0, DAY_MINUTES - 1) & F.col(spec.NAME).isin(*spec.VARIABLES)
        & F.col(spec.VALUE).isNotNull()
    ).select(spec.STAY, F.col(spec.NAME).alias("variable"), spec.OFFSET, _in_range().alias("value"))
    summary = measured.groupBy(spec.STAY, "variable").agg(
        F.count("*").alias("n_values"), F.min("value").alias("minimum"), F.max("value").alias("maximum"),
        F.avg("value").alias("mean"), F.max_by("value", spec.OFFSET).alias("last_value"))
    variables = F.explode(F.array(*[F.lit(v) for v in spec.VARIABLES])).alias("variable")
    return model.select(spec.STAY, variables).join(summary, [spec.STAY, "variable"], "left").na.fill(0, ["n_values"])


def stay_event_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stay and variable: raw events, repeats, values lost to parsing, and minutes left.

    A repeat is a further row with the same row id. A minute is lost if any of its
    values can't be parsed, as the minute then resolves to a missing value.
    """
    lab = R.bind(R.read_raw(spark, R.table_path(source_dir, "lab")), spec.LAB_SCHEMA, extra=("labid",))
    nurse = R.bind(
        R.read_raw(spark, R.table_path(source_dir, "nursecharting")), spec.NURSE_SCHEMA, extra=("nursingchartid",))
    lab = E.unify_lab_names(E.rename_lab_columns(E.filter_lab_items(lab)))
    nurse = E.unify_nurse_names(E.rename_nurse_columns(E.filter_nurse_items(nurse)))
    columns = [spec.STAY, F.col(spec.NAME).alias("variable"), spec.OFFSET, V.parse_number(spec.VALUE).isNull().alias("lost")]
    events = lab.select(F.lit("lab").alias("source"), F.col("labid").alias("id"), *columns).union(
        nurse.select(F.lit("nurse"), "nursingchartid", *columns)).where(F.col("variable").isin(*spec.VARIABLES))
    # Copies meet on their id and minutes on their offset, so no step needs all events
    # of a stay in one task.
    rows = events.groupBy(spec.STAY, "variable", spec.OFFSET, "source", "id").agg(
        F.count("*").alias("n"), F.count_if("lost").alias("lost"))
    minutes = rows.groupBy(spec.STAY, "variable", spec.OFFSET).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("id").isNotNull(), F.col("n") - 1).otherwise(0)).alias("repeats"),
        F.sum("lost").alias("lost"))
    timed = F.col(spec.OFFSET).isNotNull()
    return minutes.groupBy(spec.STAY, "variable").agg(
        F.sum("n").alias("raw_events"), F.sum("repeats").alias("repeats"), F.sum("lost").alias("unparsable"),
        F.sum(F.when(timed, 0).otherwise(F.col("n"))).alias("no_offset"),
        F.count_if(timed).alias("resolved_minutes"), F.count_if(timed & (F.col("lost") > 0)).alias("lost_minutes"))


def feature_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feature of the hourly table: rows filled with the normal value and rows clamped."""
    model, lab, nurse = _cohort_and_events(spark, source_dir)
    rows = Q.gate_series_length(H.hourly_rows(lab, nurse, model))

    def report(feature: str) -> Column:
        low, high = spec.BOUNDS[feature]
        value = F.coalesce(F.col(feature), F.lit(spec.NORMAL_VALUES[feature]))
        final = V.clamp(value, low, high)
        return F.struct(
            F.lit(feature).alias("feature"), F.count("*").alias("n_rows"),
            F.count_if(F.col(feature).isNull()).alias("filled"), F.count_if(value < low).alias("raised"),
            F.count_if(value > high).alias("lowered"), F.min(final).alias("minimum"),
            F.avg(final).alias("mean"), F.max(final).alias("maximum"))

    return rows.agg(F.array(*[report(c) for c in spec.BOUNDS]).alias("reports")).select(F.inline("reports"))


def cohort_characteristics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted and other cohort stays by hospital outcome: numbers and exact medians."""
    model, lab, nurse = _cohort_and_events(spark, source_dir)
    lengths = Q.series_lengths(H.hourly_rows(lab, nurse, model))
    accepted = F.coalesce(F.col("n_bins").between(spec.MIN_BINS, spec.MAX_BINS), F.lit(False))
    return model.join(lengths, spec.STAY, "left").groupBy(accepted.alias("accepted"), "hospitaldischargestatus").agg(
        F.count("*").alias("stays"), F.count_if(F.col("gender") == spec.GENDER_CODES["Female"]).alias("female"),
        F.count_if(F.col("unitdischargestatus") == spec.STATUS_CODES["Expired"]).alias("unit_deaths"),
        F.median("age").alias("median_age"), F.median("admissionheight").alias("median_height"),
        F.median("admissionweight").alias("median_weight"), F.median("unitdischargeoffset").alias("median_stay_minutes"))


def _plain(item: str) -> Column:
    """Item text without outer white space and ASCII capitals."""
    return F.translate(V.trim_ascii(item), string.ascii_uppercase, string.ascii_lowercase)


def _listed(item: str, wanted: Sequence[str]) -> tuple[Column, Column]:
    """Whether an item is wanted but for its spelling, and exactly."""
    item_is = lambda column, values: F.coalesce(column.isin(*values), F.lit(False))
    return item_is(_plain(item), [w.lower() for w in wanted]), item_is(F.col(item), wanted)


def quarantine_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw results and charted values that the features lose or can't use, with the first reason that holds.

    For repair at the source: items and values are exactly as delivered, stays outside the
    cohort count too, and a row that was delivered twice is listed once.
    """
    lab = R.read_raw(spark, R.table_path(source_dir, "lab"))
    nurse = R.read_raw(spark, R.table_path(source_dir, "nursecharting"))
    lab_like, lab_exact = _listed("labname", spec.LAB_ITEMS)
    label_like, label_exact = _listed("nursingchartcelltypevallabel", spec.NURSE_LABELS)
    name_like, name_exact = _listed("nursingchartcelltypevalname", spec.NURSE_NAMES)

    def candidates(table: DataFrame, source: str, like: Column, exact: Column, *columns: str) -> DataFrame:
        names = ("event_id", "minute", "item", "raw_value")
        return table.where(like).select(
            F.lit(source).alias("source"), spec.STAY, exact.alias("exact"),
            *[F.col(c).alias(n) for c, n in zip(columns, names, strict=True)])

    events = candidates(lab, "lab", lab_like, lab_exact, "labid", "labresultoffset", "labname", "labresult").union(
        candidates(nurse, "nursecharting", label_like | name_like, label_exact | name_exact,
                   "nursingchartid", "nursingchartoffset", "nursingchartcelltypevalname", "nursingchartvalue"))
    stays = R.read_raw(spark, R.table_path(source_dir, "patient")).select(spec.STAY).distinct().withColumn("known", F.lit(True))
    reason = (
        F.when(F.col("known").isNull(), "unknown_stay")
        .when(~F.col("exact"), "misspelt")
        .when(F.col("minute").isNull(), "no_offset")
        .when(F.coalesce(V.trim_ascii("raw_value"), F.lit("")) == "", "missing")
        .when(V.parse_number("raw_value").isNull(), "unparsable"))
    return (
        lookup(events, stays, spec.STAY, ["event_id"]).withColumn("reason", reason).where("reason is not null")
        .select("source", "event_id", spec.STAY, "item", "raw_value", "reason").distinct())
