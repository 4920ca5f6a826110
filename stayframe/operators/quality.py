"""Imputation, clamping, the series length gate, and cohort pruning.

Forward and backward fills are windows over one stay's hourly rows. Backward
fill runs the forward rule over descending offsets: an unbounded-following frame
would be re-evaluated per row, quadratic in the stay's length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from stayframe import spec
from stayframe.functions import values as V
from stayframe.plans.joins import keep_keys

# Name of the observed number of stays that pass the length gate.
ACCEPTED = "accepted_stays"


def impute_zero(hourly: DataFrame) -> DataFrame:
    """Every null in every numeric column becomes 0."""
    return hourly.na.fill(0)


def impute_normal(
    hourly: DataFrame, normal: Mapping[str, float] = spec.NORMAL_VALUES
) -> DataFrame:
    """Nulls in the catalogue columns take their normal value; other columns unchanged."""
    present = {c: float(v) for c, v in normal.items() if c in hourly.columns}
    cast = hourly.withColumns({c: F.col(c).cast("double") for c in present})
    return cast.na.fill(present)


def _carry(
    hourly: DataFrame, columns: Sequence[str], descending: bool,
    stay_col: str, offset_col: str,
) -> DataFrame:
    order = F.col(offset_col).desc() if descending else F.col(offset_col).asc()
    w = Window.partitionBy(stay_col).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hourly.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def impute_forward(
    hourly: DataFrame, columns: Sequence[str] = spec.VARIABLE_COLUMNS,
    normal: Mapping[str, float] = spec.NORMAL_VALUES,
    stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
) -> DataFrame:
    """Carry the latest earlier value within the stay, then fill the rest with normals.

    Statics are constant within a stay, so carrying them would change nothing.
    """
    return impute_normal(_carry(hourly, columns, False, stay_col, offset_col), normal)


def impute_backward(
    hourly: DataFrame, columns: Sequence[str] = spec.VARIABLE_COLUMNS,
    normal: Mapping[str, float] = spec.NORMAL_VALUES,
    stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
) -> DataFrame:
    """Carry the earliest later value within the stay, then fill the rest with normals."""
    return impute_normal(_carry(hourly, columns, True, stay_col, offset_col), normal)


def impute(hourly: DataFrame, strategy: str = "zero", **kwargs) -> DataFrame:
    """Fill gaps by a named strategy: zero, forward, back or normal.

    Every strategy ends with the normal-value fill. Unknown names, case variants
    included, raise ``ValueError`` while the plan is built, before any job runs.
    """
    if strategy not in spec.IMPUTE_STRATEGIES:
        raise ValueError(f"unknown way to fill gaps: {strategy!r}; choose one of {sorted(spec.IMPUTE_STRATEGIES)}")
    normal = kwargs.get("normal", spec.NORMAL_VALUES)
    if strategy == "zero":
        return impute_zero(hourly)
    if strategy == "forward":
        return impute_forward(hourly, **kwargs)
    if strategy == "back":
        return impute_backward(hourly, **kwargs)
    return impute_normal(hourly, normal)


def clip_ranges(
    hourly: DataFrame, bounds: Mapping[str, tuple[float, float]] = spec.BOUNDS
) -> DataFrame:
    """Clamp each listed column into its inclusive range; nulls stay null."""
    return hourly.withColumns({
        c: V.clamp(c, lo, hi) for c, (lo, hi) in bounds.items() if c in hourly.columns
    })


def series_lengths(hourly: DataFrame, stay_col: str = spec.STAY) -> DataFrame:
    """Number of hourly rows (non-empty bins) per stay."""
    return hourly.groupBy(stay_col).agg(F.count(F.lit(1)).alias("n_bins"))


def filter_series_length(
    hourly: DataFrame, min_bins: int = spec.MIN_BINS, max_bins: int = spec.MAX_BINS,
    stay_col: str = spec.STAY,
) -> DataFrame:
    """Stays whose series has min_bins..max_bins rows, with that count."""
    return series_lengths(hourly, stay_col).where(F.col("n_bins").between(min_bins, max_bins))


def gate_series_length(
    hourly: DataFrame, min_bins: int = spec.MIN_BINS, max_bins: int = spec.MAX_BINS,
    stay_col: str = spec.STAY, offset_col: str = spec.OFFSET, accepted: Observation | None = None,
) -> DataFrame:
    """Rows of stays that pass the length gate.

    The count is a window over the stay, so rows already partitioned by stay
    (as binned rows are) are gated without another shuffle. ``accepted`` counts the stays
    that pass, as ``accepted_stays``, during the first job that reads the result.
    """
    stay = Window.partitionBy(stay_col)
    counted = hourly.withColumn("_n_bins", F.count(F.lit(1)).over(stay))
    if accepted:
        counted = counted.withColumn("_first", F.min(offset_col).over(stay))
    gated = counted.where(F.col("_n_bins").between(min_bins, max_bins))
    if accepted:
        # A stay has one row for each hour, so exactly one is its first.
        gated = gated.observe(accepted, F.count_if(F.col(offset_col) == F.col("_first")).alias(ACCEPTED))
    return gated.drop("_n_bins", "_first")


def rejected_stays(
    cohort: DataFrame, hourly: DataFrame, min_bins: int = spec.MIN_BINS,
    max_bins: int = spec.MAX_BINS, stay_col: str = spec.STAY,
) -> DataFrame:
    """Cohort stays without an accepted series, with their row count and the reason."""
    counts = series_lengths(hourly, stay_col)
    n = F.coalesce(F.col("n_bins"), F.lit(0)).cast("long")
    out = cohort.select(stay_col).join(counts, stay_col, "left").withColumn("n_bins", n)
    reason = (
        F.when(F.col("n_bins") == 0, "no_events")
        .when(F.col("n_bins") < min_bins, "too_few_bins")
        .otherwise("too_many_bins")
    )
    return (
        out.where(~F.col("n_bins").between(min_bins, max_bins))
        .select(stay_col, "n_bins", reason.alias("reason"))
    )


def prune_stays(
    table: DataFrame, accepted: DataFrame, stay_col: str = spec.STAY
) -> DataFrame:
    """Rows of stays that produced an accepted series (a skew-safe semi-join)."""
    spread = [c for c in table.columns if c != stay_col]
    return keep_keys(table, accepted, stay_col, spread)
