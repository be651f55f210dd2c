"""Reading sorted partitions as Arrow batches without splitting a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_starts(rows: pa.Table | pa.RecordBatch, by: list[str]) -> np.ndarray:
    """True where a row's key differs from the row before it."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for name in by:
        values = rows.column(name).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new


def whole_keys(batches: Iterator[pa.RecordBatch], by: list[str], rows: int = 200_000) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """(key starts, rows) in chunks of about ``rows`` rows of a stream sorted by ``by``; no key spans two chunks."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        new = key_starts(table, by)
        cut = int(np.flatnonzero(new)[-1])
        if cut:
            yield new[:cut], table.slice(0, cut)
        held = table.slice(cut).to_batches()
        count = 0
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        if table.num_rows:
            yield key_starts(table, by), table
