"""The series stage: cohort events to gated, imputed, clamped hourly feature rows.

All stays run in one plan. The event logs are reduced to one wide row per (stay,
minute) before anything is shuffled on the stay key. The cohort filter goes
before that reduction as a broadcast semi-join when the cohort's key count is
checked small. Otherwise it goes after the reduction as a shuffled join, which
shares the stay-keyed exchange that the window needs anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stayframe import spec
from stayframe.operators import events as E
from stayframe.operators import quality as Q
from stayframe.operators import timeseries as TS
from stayframe.plans.sizing import BROADCAST_MAX_ROWS, broadcast_if_small


def cohort_events(
    lab_events: DataFrame, nurse_events: DataFrame, cohort_keys: DataFrame,
    stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
) -> DataFrame:
    """Cleaned lab and nurse events of cohort stays with a non-null offset."""
    events = E.union_events(nurse_events, lab_events).where(F.col(offset_col).isNotNull())
    return E.restrict_to_cohort(events, cohort_keys, stay_col)


def cohort_wide_rows(
    events: DataFrame, cohort_keys: DataFrame,
    variables: Sequence[str] = spec.VARIABLES,
    stay_col: str = spec.STAY, broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Wide minute rows of cohort stays, with the cohort filter placed by size."""
    keys, small = broadcast_if_small(cohort_keys.select(stay_col), broadcast_max_rows)
    if small:
        return TS.events_to_timeseries(events.join(keys, stay_col, "left_semi"), variables)
    # Inner join on distinct keys; unlike a semi-join it is not pushed below the
    # aggregation, so the raw rows are reduced before the stay-keyed shuffle.
    return TS.events_to_timeseries(events, variables).join(keys, stay_col, "inner")


def attach_statics(
    binned: DataFrame, model: DataFrame, stay_col: str = spec.STAY
) -> DataFrame:
    """Repeat each stay's statics on its hourly rows (stays without rows vanish)."""
    joined = binned.join(model.select(*spec.MODEL_COLUMNS), stay_col, "inner")
    return joined.select(*binned.columns, *spec.STATIC_COLUMNS)


def binned_from_events(
    events: DataFrame, model: DataFrame,
    options: spec.SeriesOptions = spec.SeriesOptions(),
) -> DataFrame:
    """Hourly rows of cohort stays from one cleaned event log, before statics."""
    events = events.where(F.col(spec.OFFSET).isNotNull())
    wide = cohort_wide_rows(events, model.select(spec.STAY), options.variables)
    return TS.bin_timeseries(wide, options.bin_width, options.variable_columns,
                             lead=options.lead_columns,
                             segmented_lead=options.segmented_lead)


def features_from_events(
    events: DataFrame, model: DataFrame,
    options: spec.SeriesOptions = spec.SeriesOptions(),
) -> DataFrame:
    """Feature rows of accepted cohort stays from one cleaned event log."""
    hourly = attach_statics(binned_from_events(events, model, options), model)
    return finish_features(hourly, options)


def binned_rows(
    lab_events: DataFrame, nurse_events: DataFrame, model: DataFrame,
    options: spec.SeriesOptions = spec.SeriesOptions(),
) -> DataFrame:
    """Hourly rows of cohort stays before statics are attached."""
    return binned_from_events(E.union_events(nurse_events, lab_events), model, options)


def hourly_rows(
    lab_events: DataFrame, nurse_events: DataFrame, model: DataFrame,
    options: spec.SeriesOptions = spec.SeriesOptions(),
) -> DataFrame:
    """Hourly rows of cohort stays with their statics, before imputation."""
    return attach_statics(binned_rows(lab_events, nurse_events, model, options), model)


def finish_features(
    hourly: DataFrame, options: spec.SeriesOptions = spec.SeriesOptions(),
    accepted: Observation | None = None,
) -> DataFrame:
    """Length gate, imputation and clamping of hourly rows with statics."""
    gated = Q.gate_series_length(hourly, options.min_bins, options.max_bins, accepted=accepted)
    # The gate only counts rows, so running it before imputation changes no value
    # and leaves the fill windows at most max_bins rows per stay.
    filled = Q.impute(gated, options.strategy, columns=options.variable_columns)
    return Q.clip_ranges(filled).select(*hourly.columns)


def hourly_features(
    lab_events: DataFrame, nurse_events: DataFrame, model: DataFrame,
    options: spec.SeriesOptions = spec.SeriesOptions(), accepted: Observation | None = None,
) -> DataFrame:
    """Accepted stays' hourly feature rows: binned, with statics, filled, gated, clamped.

    ``accepted`` counts the accepted stays while the rows are computed for the first time.
    """
    return finish_features(hourly_rows(lab_events, nurse_events, model, options), options, accepted)


def hourly_vitals(nurse_events: DataFrame, width: int = spec.BIN_WIDTH) -> DataFrame:
    """Hourly bedside variables of every charted stay, unimputed and unclamped."""
    wide = TS.events_to_timeseries(nurse_events, spec.NURSE_VARIABLES)
    return TS.bin_timeseries(wide, width, columns=spec.NURSE_VARIABLE_COLUMNS, lead=())
