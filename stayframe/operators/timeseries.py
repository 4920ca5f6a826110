"""Long events to wide minute rows to hourly bins.

Plan shape, at any scale:

1. ``events_to_timeseries`` is one ``groupBy(stay, offset)`` with the duplicate
   rule folded into per-variable aggregates. The shuffle key includes the offset,
   so a stay with a huge share of the raw rows is spread across all reducers. Events
   are shuffled before they are reduced: a wide row takes several times the memory of
   an event, and a task that reads a file would hold those of all its minutes.
2. ``bin_timeseries`` shuffles the wide rows once on the stay key for the
   glucose lead. After the pre-aggregation a stay has at most one wide row per
   distinct minute offset, so the window is bounded by the stay's length in
   minutes, not by its raw row count. The bin aggregation and the length count
   that follow reuse that partitioning without another exchange. A segmented
   look-ahead (per stay and hour, linked by a per-hour table) is available where
   even that bound is too loose.

Both shuffles have an explicit number of partitions. Adaptive execution would merge them by
their compressed size, and a task that makes, sorts, shifts and bins so many wide rows takes
gigabytes of memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe import spec
from stayframe.functions import values as V
from stayframe.plans.joins import SALT_BUCKETS
from stayframe.plans.ordering import number_in_blocks
from stayframe.plans.sizing import spread


def _nan() -> Column:
    return F.lit(float("nan"))


def _resolved(values: Column) -> Column:
    """Largest value, or null when any value is null.

    Nulls are mapped to NaN, which Spark orders above every number (infinity
    included), so one ``max`` finds either; NaN then turns back into null.
    Parsed values are never NaN themselves, since 'nan' text parses to null.
    """
    return F.nanvl(F.max(values), F.lit(None).cast("double"))


def resolve_duplicates(
    events: DataFrame, stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
    name_col: str = spec.NAME, value_col: str = spec.VALUE,
) -> DataFrame:
    """One value per (stay, offset, name): null if any is null, else the largest."""
    return events.groupBy(stay_col, offset_col, name_col).agg(
        _resolved(F.coalesce(F.col(value_col), _nan())).alias(value_col)
    )


def _variable_aggregates(
    variables: Sequence[str], name_col: str, value_col: str
) -> list[Column]:
    name, value = F.col(name_col), F.col(value_col)
    return [
        _resolved(F.when(name == v, F.coalesce(value, _nan()))).alias(spec.column_name(v))
        for v in variables
    ]


def pivot_events(
    resolved: DataFrame, variables: Sequence[str] = spec.VARIABLES,
    stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
    name_col: str = spec.NAME, value_col: str = spec.VALUE,
) -> DataFrame:
    """Resolved catalogue events to one wide row per (stay, offset) having any."""
    value = F.col(value_col)
    aggs = [F.max(F.when(F.col(name_col) == v, value)).alias(spec.column_name(v))
            for v in variables]
    return (
        resolved.where(F.col(name_col).isin(*variables))
        .groupBy(stay_col, offset_col).agg(*aggs)
    )


def events_to_timeseries(
    events: DataFrame, variables: Sequence[str] = spec.VARIABLES,
    stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
    name_col: str = spec.NAME, value_col: str = spec.VALUE,
) -> DataFrame:
    """Wide rows: one per distinct (stay, offset), catalogue variables as columns.

    Deduplication and pivot fuse into one aggregation. Offsets whose events all
    have other names still make a row (all variables null): they count as
    positions for the glucose lead. Null offsets are dropped.
    """
    narrow = events.where(F.col(offset_col).isNotNull()).select(stay_col, offset_col, name_col, value_col)
    return (
        spread(narrow, stay_col, offset_col)
        .groupBy(stay_col, offset_col)
        .agg(*_variable_aggregates(variables, name_col, value_col))
    )


def attach_stay_key(
    events: DataFrame, stay_col: str = spec.STAY, offset_col: str = spec.OFFSET
) -> DataFrame:
    """Distinct (stay, offset) pairs that become wide rows."""
    return events.where(F.col(offset_col).isNotNull()).select(stay_col, offset_col).distinct()


def pad_variables(
    events: DataFrame, variables: Sequence[str] = spec.VARIABLES,
    stay_col: str = spec.STAY, name_col: str = spec.NAME,
) -> DataFrame:
    """Per stay and variable: whether any event has that name (else an all-null column)."""
    name = F.col(name_col)
    flags = [F.max(name == v).alias(f"_v{i}") for i, v in enumerate(variables)]
    per_stay = events.groupBy(stay_col).agg(*flags)
    pairs = ", ".join(
        f"'{v.replace(chr(39), chr(39) * 2)}', `_v{i}`" for i, v in enumerate(variables)
    )
    return per_stay.selectExpr(
        stay_col, f"stack({len(variables)}, {pairs}) AS (variable, observed)"
    )


def order_events(
    events: DataFrame, stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
    name_col: str = spec.NAME, value_col: str = spec.VALUE, out_col: str = "position",
) -> DataFrame:
    """Number each stay's events by offset, then name (code point), then value, nulls last."""
    order = [F.col(offset_col).asc_nulls_last(), F.col(name_col).asc(), F.col(value_col).asc_nulls_last()]
    return number_in_blocks(events, stay_col, [hour_block(offset_col)], order, out_col)


def order_by_offset(
    events: DataFrame, stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
    out_col: str = "position",
) -> DataFrame:
    """Number each stay's events by offset alone, null offsets last.

    Events without an offset may come in any order, so many of them are spread by their values.
    """
    spread = F.coalesce(F.pmod(F.xxhash64(*events.columns), F.lit(SALT_BUCKETS)), F.lit(0))
    blocks = [hour_block(offset_col), F.when(F.col(offset_col).isNull(), spread).otherwise(0)]
    return number_in_blocks(events, stay_col, blocks, [F.col(offset_col)], out_col)


def hour_block(offset_col: str = spec.OFFSET) -> Column:
    """Hour of an offset, rounded down; events without one come after all others."""
    return F.coalesce(F.floor(F.col(offset_col) / 60), F.lit(2**63 - 1))


def lead_columns(
    wide: DataFrame, columns: Sequence[str] = ("glucose",),
    stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
    segment_width: int | None = None, segment_col: str | None = None,
) -> DataFrame:
    """Each row takes the listed columns from the next row of its stay (null on the last).

    The next row is the next wide row whatever the time gap, so a reading can move
    into an earlier hour; this look-ahead is part of the preset's semantics.

    The default is one window over each stay's wide rows, whose size is bounded by
    the stay's distinct minute offsets (the raw rows were reduced before). With
    ``segment_width`` the look-ahead never needs a whole stay in one task, at
    the price of a second pass (about 1.6 times slower at small scale).
    Rows are grouped by (stay, offset div width); integer offsets bound such a
    group to 2 * width - 1 rows, and the lead runs inside it. The last row of a
    segment takes the first row of the next non-empty segment of its stay, from
    a table with one row per segment. ``segment_col`` keeps the segment index
    under that name, so a later grouping by (stay, segment) reuses the
    partitioning. Without ``segment_width`` a plain window over the stay is used.
    """
    if not columns:
        return wide
    if segment_width is None:
        w = Window.partitionBy(stay_col).orderBy(offset_col)
        return wide.withColumns({c: F.lead(c, 1).over(w) for c in columns})
    seg = segment_col or "_segment"
    rows = wide.withColumn(seg, V.bin_index(offset_col, segment_width))
    within = Window.partitionBy(stay_col, seg).orderBy(offset_col)
    rows = rows.withColumns({
        "_next_offset": F.lead(offset_col, 1).over(within),
        **{f"_in_{c}": F.lead(c, 1).over(within) for c in columns},
    })
    offset = F.col(offset_col)
    # The first row of each segment, read from the windowed rows with every
    # column: both branches then share one exchange of the wide rows, which
    # Spark reuses instead of computing the rows twice.
    first = F.min_by(F.struct(*[F.col(c) for c in rows.columns]), offset)
    heads = rows.groupBy(stay_col, seg).agg(first.alias("_first")).select(
        stay_col, seg, *[F.col(f"_first.{c}").alias(f"_head_{c}") for c in columns]
    )
    across = Window.partitionBy(stay_col).orderBy(seg)
    nexts = heads.select(
        stay_col, seg, *[F.lead(f"_head_{c}", 1).over(across).alias(f"_nx_{c}") for c in columns]
    ).repartition(stay_col, seg)
    joined = rows.join(nexts, [stay_col, seg], "left")
    last = F.col("_next_offset").isNull()
    shifted = joined.withColumns({
        c: F.when(last, F.col(f"_nx_{c}")).otherwise(F.col(f"_in_{c}")) for c in columns
    })
    helpers = ["_next_offset"] + [f"_{k}_{c}" for c in columns for k in ("in", "nx")]
    out = shifted.drop(*helpers)
    keep = [c for c in wide.columns] + ([seg] if segment_col else [])
    return out.select(*keep)


def drop_empty_rows(wide: DataFrame, columns: Sequence[str] = spec.VARIABLE_COLUMNS) -> DataFrame:
    """Drop rows where every listed column is null."""
    return wide.na.drop(how="all", subset=list(columns))


def with_bin(
    df: DataFrame, width: int = spec.BIN_WIDTH, offset_col: str = spec.OFFSET,
    bin_col: str = spec.BIN,
) -> DataFrame:
    return df.withColumn(bin_col, V.bin_index(offset_col, width))


def fill_bin_mean(
    binned: DataFrame, columns: Sequence[str] = spec.VARIABLE_COLUMNS,
    stay_col: str = spec.STAY, bin_col: str = spec.BIN,
) -> DataFrame:
    """Nulls take the mean of their column within the same stay and bin; rows kept."""
    w = Window.partitionBy(stay_col, bin_col)
    return binned.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(w)) for c in columns})


def last_row_per_bin(
    binned: DataFrame, stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
    bin_col: str = spec.BIN,
) -> DataFrame:
    """Latest minute offset of each (stay, bin): the row that supplies the bin's values."""
    return binned.groupBy(stay_col, bin_col).agg(F.max(offset_col).alias("last_offset"))


def aggregate_bins(
    binned: DataFrame, columns: Sequence[str] = spec.VARIABLE_COLUMNS,
    stay_col: str = spec.STAY, offset_col: str = spec.OFFSET, bin_col: str = spec.BIN,
) -> DataFrame:
    """One row per (stay, bin): the latest row's value if present, else the bin mean.

    ``max_by`` returns the latest row's value even when it is null, and the mean
    skips nulls, which is exactly fill-by-mean followed by keep-last.
    """
    offset = F.col(offset_col)
    aggs = [F.coalesce(F.max_by(c, offset), F.avg(c)).alias(c) for c in columns]
    return (
        binned.groupBy(stay_col, bin_col).agg(*aggs)
        .withColumnRenamed(bin_col, offset_col)
        .select(stay_col, offset_col, *columns)
    )


def bin_timeseries(
    wide: DataFrame, width: int = spec.BIN_WIDTH,
    columns: Sequence[str] = spec.VARIABLE_COLUMNS,
    lead: Sequence[str] = ("glucose",),
    stay_col: str = spec.STAY, offset_col: str = spec.OFFSET,
    segmented_lead: bool = False,
) -> DataFrame:
    """Wide minute rows to hourly rows: lead, drop empty rows, bin, last-or-mean.

    The result's ``itemoffset`` is the bin index. Empty hours are not generated and
    negative bins are kept. With ``segmented_lead`` the look-ahead runs per
    (stay, bin) segment and the bins are aggregated on the same partitioning, so
    no step holds a whole stay's minute rows.
    """
    lead = [c for c in lead if c in columns]
    if lead and segmented_lead:
        binned = lead_columns(wide, lead, stay_col, offset_col, width, segment_col=spec.BIN)
    else:
        by_stay = spread(wide, stay_col)
        binned = with_bin(lead_columns(by_stay, lead, stay_col, offset_col), width, offset_col)
    kept = drop_empty_rows(binned, columns)
    return aggregate_bins(kept, columns, stay_col, offset_col)
