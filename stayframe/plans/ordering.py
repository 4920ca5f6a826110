"""Positions within ordered groups that never put a whole group into one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row
of a group to one task; a group holding a third of the data would then be sorted
by a single core. Here the rows are range-partitioned on (group, order), so a
large group is split over several contiguous partitions. Each partition numbers
its own slice; the numbered slices are stored, and only the groups cut by a
partition boundary need a start offset. There are fewer such cuts than
partitions, so the correction table has a size bounded by the partition count
and is safe to broadcast.

Long logs are numbered in blocks instead, such as the hours of a stay. A row's
block follows from its own values, so nothing has to be stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.plans.storage import materialize

_PART = "_range_part"
_LOCAL = "_local_pos"
_COUNT = "_slice_rows"
_START = "_slice_start"


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out_col: str = "position",
    num_partitions: int | None = None,
    out_type: str = "int",
) -> DataFrame:
    """Add ``out_col``: 1, 2, ... within each group in ``order`` (ties in any order).

    With no group columns this numbers the whole frame, still without a
    single-partition sort. Groups of more than two billion rows need the type ``long``.
    """
    keys = [F.col(c) for c in group_cols] + list(order)
    # An explicit count (default: the session's shuffle partitions) is never
    # coalesced by adaptive execution, so every branch that reads the partition
    # id sees the same partitions.
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys)
    tagged = ranged.withColumn(_PART, F.spark_partition_id())
    slice_window = Window.partitionBy(_PART, *group_cols).orderBy(*order)
    # The slice numbers are stored once: the counts below and the final join must
    # see the same partition of every row, and two separate evaluations of a
    # range exchange sample their own bounds and may cut the groups differently.
    local = materialize(
        tagged.withColumn(_LOCAL, F.row_number().over(slice_window)), "numbered-slices"
    )

    slices = local.groupBy(_PART, *group_cols).agg(F.count(F.lit(1)).alias(_COUNT))
    if group_cols:
        cut = (
            slices.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n_slices"))
            .where(F.col("_n_slices") > 1).drop("_n_slices")
        )
        # At most one group per partition boundary is cut: bounded by the partition count.
        slices = slices.join(F.broadcast(cut), list(group_cols), "left_semi")
    earlier = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = slices.select(
        _PART, *group_cols,
        F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_START),
    )
    # One row per cut slice (or per partition without groups): bounded, broadcast.
    out = local.join(F.broadcast(starts), [_PART, *group_cols], "left")
    return out.withColumn(
        out_col, (F.col(_LOCAL) + F.coalesce(F.col(_START), F.lit(0))).cast(out_type)
    ).drop(_PART, _LOCAL, _START)


def number_in_blocks(
    df: DataFrame, group_col: str, blocks: Sequence[Column], order: Sequence[Column],
    out_col: str = "position",
) -> DataFrame:
    """Add ``out_col``: 1, 2, ... within each group in ``order`` (ties in any order).

    ``blocks`` are non-null values, computed from a row alone, that never decrease along
    ``order``. Each task numbers whole blocks; a block starts after the rows of the earlier
    ones, which takes the last number of each block. Rows without a group are left out.

    Last numbers are taken from whole numbered rows, so that both branches need the same
    exchange of rows: Spark then reads and shuffles the log once.
    """
    names = [f"_block_{i}" for i in range(len(blocks))]
    keys = [group_col, *names]
    rows = df.withColumns(dict(zip(names, blocks))).where(F.col(group_col).isNotNull())
    earlier = Window.partitionBy(group_col).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    last = F.max(F.struct(_LOCAL, *df.columns))[_LOCAL]
    starts = local.groupBy(*keys).agg(last.alias(_COUNT)).select(
        *keys, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_START))
    numbered = local.join(starts, keys)
    return numbered.select(*df.columns, (F.col(_LOCAL) + F.col(_START)).cast("int").alias(out_col))
