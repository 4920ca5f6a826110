"""Inputs for models of the course of a stay, and a model of hospital death.

Each job reads the raw tables of a source folder. What a model needs again for stays that
arrive later (scaling ranges, fitted weights) is written to ``output_dir``, or to a fresh
folder under ``spark.checkpoint.dir`` when none is given.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stayframe import spec
from stayframe.functions import values as V
from stayframe.operators import cohort as C
from stayframe.operators import events as E
from stayframe.plans import hourly as H
from stayframe.plans.sizing import spread
from stayframe.plans.storage import materialize, scratch_path
from stayframe.reports import summarize_first_day
from stayframe.sources import tables as R

# Stays discharged up to this year train a model; later ones test it.
LAST_TRAINING_YEAR = 2014
# Weight of the sum of squared coefficients in what the risk model minimizes.
PENALTY = 0.05

STEP_FEATURES = (*spec.VARIABLE_COLUMNS, "age", "admissionheight", "admissionweight")
RISK_FEATURES = ("age", *spec.VARIABLE_COLUMNS)


def _stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort's stays, and whether each one is for training."""
    stays, _ = C.build_cohort(R.read_patient(spark, source_dir), materialize=materialize)
    early = F.col("hospitaldischargeyear") <= LAST_TRAINING_YEAR
    return stays.withColumn("training", F.coalesce(early, F.lit(False)))


def _events(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return E.lab_events(R.read_lab(spark, source_dir)), E.nurse_events(R.read_nurse(spark, source_dir))


def _died() -> Column:
    """Hospital outcome as 1 or 0; null if unknown."""
    status = F.col("hospitaldischargestatus")
    return F.when(status != spec.STATUS_DEFAULT, status).alias("died")


def _filled(column: str) -> Column:
    """A variable with its normal value for a gap, clamped to its range."""
    return V.clamp(F.coalesce(F.col(column), F.lit(spec.NORMAL_VALUES[column])), *spec.BOUNDS[column]).alias(column)


# ---- what was known at each hour -------------------------------------------

def _events_with_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned events with the minute at which they were entered."""
    raw = lambda name: R.read_raw(spark, R.table_path(source_dir, name))
    revised = F.coalesce("labresultrevisedoffset", "labresultoffset").cast("long").alias("entered")
    charted = F.col("nursingchartentryoffset").cast("long").alias("entered")
    lab = E.rename_lab_columns(E.filter_lab_items(R.bind(raw("lab"), spec.LAB_SCHEMA, extra=(revised,))))
    nurse = E.rename_nurse_columns(E.filter_nurse_items(R.bind(raw("nursecharting"), spec.NURSE_SCHEMA, extra=(charted,))))
    nurse = E.unify_nurse_names(E.convert_temperature(E.clean_numeric_values(nurse)))
    return E.union_events(E.clean_numeric_values(E.unify_lab_names(lab)), E.drop_item_label(nurse))


def latest_known(events: DataFrame, stays: DataFrame, entered_col: str = "entered") -> DataFrame:
    """Per stay and full hour in the unit, each variable's latest value that had been entered by then.

    Of several values of the latest minute, the largest counts. A variable without any is null.
    Events are reduced to one row per stay and hour of entry before a stay's rows meet, and
    hours without news are filled in last.
    """
    columns = spec.VARIABLE_COLUMNS
    usable = events.where(
        F.col(spec.NAME).isin(*spec.VARIABLES) & F.col(spec.VALUE).isNotNull()
        & F.col(spec.OFFSET).isNotNull() & F.col(entered_col).isNotNull())
    known_from = F.ceil(F.greatest(spec.OFFSET, entered_col) / 60)
    timed = E.restrict_to_cohort(usable, stays).withColumn("hour", F.greatest(known_from, F.lit(1)).cast("long"))
    minutes = timed.groupBy(spec.STAY, "hour", spec.OFFSET).agg(*[
        F.max(F.when(F.col(spec.NAME) == v, F.col(spec.VALUE))).alias(spec.column_name(v)) for v in spec.VARIABLES])
    # Two fixed-width aggregates a variable, as the largest pair of both would need a sort.
    at = {c: F.when(F.col(c).isNotNull(), F.col(spec.OFFSET)) for c in columns}
    # Explicit numbers of partitions, as merged ones hold too many wide rows for a task's memory.
    news = spread(minutes, spec.STAY, "hour").groupBy(spec.STAY, "hour").agg(
        *[F.max(at[c]).alias(f"{c}_at") for c in columns], *[F.max_by(c, at[c]).alias(c) for c in columns])

    last = F.floor(F.col("unitdischargeoffset") / 60).alias("last")
    every_stay = stays.select(spec.STAY, F.lit(1).cast("long").alias("hour"), last)
    # A stay can have two rows for its first hour. Both see the same values, and the
    # first of them spans no hours.
    course = Window.partitionBy(spec.STAY).orderBy("hour")
    until = F.least(F.lead("hour").over(course) - 1, F.max("last").over(Window.partitionBy(spec.STAY)))
    spans = spread(news.unionByName(every_stay, allowMissingColumns=True), spec.STAY).select(
        spec.STAY, "hour", until.alias("until"),
        *[F.max(F.struct(f"{c}_at", c)).over(course)[c].alias(c) for c in columns])
    hours = F.explode(F.sequence("hour", "until")).alias("hour")
    return spans.where("hour <= until").select(spec.STAY, hours, *columns)


def features_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the bedside knew at each full hour of a stay, to test models as they would run live.

    Values that were entered later don't show. ``n_known`` counts the variables that had a value;
    the others have their normal values.
    """
    known = latest_known(_events_with_entry(spark, source_dir), _stays(spark, source_dir))
    n_known = sum(F.col(c).isNotNull().cast("int") for c in spec.VARIABLE_COLUMNS)
    return known.select(spec.STAY, "hour", n_known.alias("n_known"), *[_filled(c) for c in spec.VARIABLE_COLUMNS])


# ---- sequences -------------------------------------------------------------

def feature_ranges(rows: DataFrame, features: Sequence[str] = STEP_FEATURES) -> DataFrame:
    """Smallest and largest value of each feature (null without rows)."""
    ranges = [
        F.struct(F.lit(c).alias("feature"), F.min(c).cast("double").alias("minimum"), F.max(c).cast("double").alias("maximum"))
        for c in features]
    return rows.agg(F.array(*ranges).alias("ranges")).select(F.inline("ranges"))


def to_sequences(rows: DataFrame, ranges: Sequence[Row], length: int = spec.MAX_BINS) -> DataFrame:
    """One row per stay from its hourly rows: scaled steps, padded with zeros to ``length``.

    ``ranges`` has the rows of :func:`feature_ranges`. Values outside them end outside 0 to 1.
    """
    scaled = [
        (F.col(r.feature) - F.lit(r.minimum)) / F.lit(r.maximum - r.minimum) if r.maximum > r.minimum else F.lit(0.0)
        for r in ranges]
    stay = [spec.STAY, "training", "unitdischargeoffset", "hospitaldischargestatus"]
    hours = F.sort_array(F.collect_list(F.struct(spec.OFFSET, F.array(*scaled).alias("step"))))
    padding = F.array_repeat(F.array(*[F.lit(0.0)] * len(ranges)), F.lit(length) - F.size("hours"))
    return rows.groupBy(*stay).agg(hours.alias("hours")).select(
        spec.STAY, "training", F.size("hours").alias("n_steps"), F.concat(F.col("hours.step"), padding).alias("steps"),
        F.col(f"hours.{spec.OFFSET}").alias("hours"),
        F.transform(f"hours.{spec.OFFSET}", lambda hour: F.col("unitdischargeoffset") - hour * spec.BIN_WIDTH).alias("minutes_left"),
        _died())


def training_sequences(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Accepted stays as equally long, scaled sequences with outcomes.

    Each feature's range over the training stays is written to ``ranges``, to scale later
    stays alike. Without training stays there is no range, and no rows.
    """
    stays = _stays(spark, source_dir)
    features = H.hourly_features(*_events(spark, source_dir), C.select_model_columns(stays))
    # Stored, as the ranges must be known before the first row can be scaled.
    rows = materialize(features.join(stays.select(spec.STAY, "training"), spec.STAY), "hourly-features")
    path = os.path.join(output_dir or scratch_path(spark, "sequences"), "ranges")
    feature_ranges(rows.where("training")).coalesce(1).write.parquet(path)
    ranges = {r.feature: r for r in spark.read.parquet(path).collect()}
    if ranges["age"].minimum is None:
        rows, ranges = rows.where(F.lit(False)), {c: Row(feature=c, minimum=0.0, maximum=0.0) for c in STEP_FEATURES}
    return to_sequences(rows, [ranges[c] for c in STEP_FEATURES])


# ---- risk of death ---------------------------------------------------------

def fit_risk(stays: DataFrame, features: Sequence[str] = RISK_FEATURES, penalty: float = PENALTY) -> PipelineModel:
    """Logistic regression of ``died`` on standardized features, with penalized weights."""
    # Spark halves the squared weights.
    regression = LogisticRegression(labelCol="died", regParam=2 * penalty, maxIter=1000, tol=1e-12)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), regression]).fit(stays)


def mortality_risk(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Risk of hospital death of each cohort stay, from its age and first day in the unit.

    The model learns from earlier stays with a known outcome and is written to ``model``, from
    where it is loaded to score. If all of them ended alike, that outcome is everyone's risk
    and no model is written; without such stays the risk is null.
    """
    stays = _stays(spark, source_dir)
    means = summarize_first_day(C.select_model_columns(stays), *_events(spark, source_dir)).groupBy(spec.STAY).agg(*[
        F.max(F.when(F.col("variable") == v, F.col("mean"))).alias(spec.column_name(v)) for v in spec.VARIABLES])
    training = F.col("training") & _died().isNotNull()
    described = materialize(stays.join(means, spec.STAY).select(
        spec.STAY, training.alias("training"), _died(), "age", *[_filled(c) for c in spec.VARIABLE_COLUMNS]), "first-day")
    outcomes = [r.died for r in described.where("training").select("died").distinct().collect()]
    if len(outcomes) < 2:
        risk = F.lit(outcomes[0] if outcomes else None).cast("double")
        return described.select(spec.STAY, "training", "died", risk.alias("risk"))
    path = os.path.join(output_dir or scratch_path(spark, "mortality-risk"), "model")
    fit_risk(described.where("training")).save(path)
    scored = PipelineModel.load(path).transform(described)
    return scored.select(spec.STAY, "training", "died", vector_to_array("probability")[1].alias("risk"))
