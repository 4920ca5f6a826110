"""Joins of event logs with key tables that stay balanced under skew.

A shuffled semi-join partitions both sides by the key, so every row of one stay
meets in one task; a stay holding a large share of the events would then be
processed by a single core. When the key table is checked small it is broadcast
instead and the events are not shuffled at all. Otherwise each event gets a salt
from a hash of its own columns and each key is repeated once per salt: the join
runs on (key, salt), which spreads one stay's events over ``salt_buckets`` tasks
while every event still meets exactly one copy of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.plans.sizing import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, broadcast_if_small

SALT_BUCKETS = 32
_SALT = "_salt"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key_col: str,
    spread_cols: Sequence[str],
    how: str = "left",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt_buckets: int = SALT_BUCKETS,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``rows`` to ``table`` (at most one row per key) without a hot key in one task.

    ``table`` is broadcast when its row count and its bytes are checked small. Otherwise each row
    gets a salt from a hash of ``spread_cols`` and the table is repeated once per
    salt, so the join on (key, salt) matches exactly as the plain join would.
    """
    small, is_small = broadcast_if_small(table, broadcast_max_rows, broadcast_max_bytes)
    if is_small:
        return rows.join(small, key_col, how)
    # The salt is a hash of the row's own values, so a retried task sends every
    # row to the same place again.
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(salt_buckets))
    salted_table = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    salted_rows = rows.withColumn(_SALT, salt.cast("int"))
    return salted_rows.join(salted_table, [key_col, _SALT], how).drop(_SALT)


def keep_keys(
    rows: DataFrame,
    keys: DataFrame,
    key_col: str,
    spread_cols: Sequence[str],
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Rows whose ``key_col`` value occurs in ``keys`` (repeats kept, no duplication)."""
    return lookup(rows, keys.select(key_col), key_col, spread_cols, "left_semi",
                  broadcast_max_rows, salt_buckets)
