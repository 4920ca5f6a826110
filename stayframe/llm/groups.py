"""Whole groups of rows in Python tasks, without holding a partition in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows that are looked at together, unless a group has more.
STEP = 2000


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of some whole groups each, from rows that arrive sorted by the integer ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, STEP):
            part = batch.slice(at, STEP)
            keys = part.column(key).to_numpy()
            begin = int(np.searchsorted(keys, keys[-1]))
            if held and (begin or held[-1].column(key)[-1].as_py() != keys[-1]):
                yield pa.Table.from_batches([*held, part.slice(0, begin)]).combine_chunks()
                held = []
            elif begin:
                yield pa.Table.from_batches([part.slice(0, begin)])
            held.append(part.slice(begin))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
