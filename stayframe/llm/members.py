"""Keep or drop the rows of some ids without shuffling the other rows' long texts.

The ids are hashed into a bitmap of bounded size, which is broadcast. Rows whose bit
isn't set can't be among the ids and stay where they are. Only the others, few more
than the ids themselves, meet the ids in an exact join.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits for each id. Between 128 KB and 32 MB are broadcast; with many more ids than
# that has room for, more rows are shuffled, and the result is the same.
BITS_PER_ID = 16
LEAST_BITS, MOST_BITS = 20, 28


def _split(rows: DataFrame, ids: DataFrame, id_col: str, count: int) -> DataFrame:
    """Rows (row, member_id, possible) with all columns of ``rows`` in one struct."""
    bits = 1 << min(MOST_BITS, max(LEAST_BITS, int(log2(max(1, BITS_PER_ID * count))) + 1))
    place = lambda column: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(bits)) + 1
    marked = ids.select(place(id_col).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    placed = rows.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("member_id")).withColumn(
        "place", place("member_id")).withColumn("part", F.bitmap_bucket_number("place"))
    return placed.join(F.broadcast(marked), "part", "left").select(
        "row", "member_id", F.coalesce(is_set, F.lit(False)).alias("possible"))


def keep_members(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows whose integer id is in the stored table ``ids`` (column ``id_col``)."""
    found = _split(rows, ids, id_col, ids.count()).where("possible")
    members = ids.select(F.col(id_col).cast("long").alias("member_id"))
    return found.join(members, "member_id", "left_semi").select("row.*")


def drop_members(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows whose integer id is null or not in the stored table ``ids`` (column ``id_col``)."""
    found = _split(rows, ids, id_col, ids.count())
    members = ids.select(F.col(id_col).cast("long").alias("member_id"))
    return found.where("not possible").select("row.*").union(
        found.where("possible").join(members, "member_id", "left_anti").select("row.*"))
