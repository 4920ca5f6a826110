"""Size checks that gate explicit broadcasts, and shuffles whose partitions stay small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Key sets up to this many rows (8-byte stay keys, a few MB) are broadcast.
BROADCAST_MAX_ROWS = 2_000_000
# Tables with texts or lists reach this size with fewer rows.
BROADCAST_MAX_BYTES = 64 << 20


def at_most_rows(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has no more than ``limit`` rows; each task only sends its count."""
    return df.count() <= limit


def _bytes(field: T.StructField) -> Column:
    """About how much memory a value takes."""
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.lit(16) + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
    if isinstance(field.dataType, T.ArrayType):
        return F.lit(16) + 8 * F.coalesce(F.size(F.col(field.name)), F.lit(0))
    return F.lit(8)


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES,
) -> tuple[DataFrame, bool]:
    """Broadcast hint on ``df`` when both its row count and its measured size are within the limits."""
    size = sum((_bytes(field) for field in df.schema.fields), F.lit(0))
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    if rows <= limit and total <= max_bytes:
        return F.broadcast(df), True
    return df, False


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into as many partitions as the session has for shuffles.

    As the number is explicit, adaptive execution doesn't merge partitions, so a task's
    share of the rows falls with that number. Later steps by these keys need no other shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
