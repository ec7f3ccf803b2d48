"""Consecutive rows of equal key, gathered from a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def consecutive_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of rows with equal integer ``key``; the stream must be sorted by it.

    One group is held at a time, so groups must be of bounded size.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            if held and held[0].column(held[0].schema.get_field_index(key))[0].as_py() != keys[lo]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def group_blocks(batches: Iterator[pa.RecordBatch], key: str, size: int) -> Iterator[pa.Table]:
    """Tables of at least ``size`` bytes (the last may have less) that split no run of equal ``key``.

    The stream must be sorted by the integer key.
    """
    held: list[pa.RecordBatch] = []
    held_bytes, last = 0.0, None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if last is not None and keys[0] != last:
            cuts = np.concatenate([[0], cuts])
        last, lo, row_bytes = keys[-1], 0, max(1.0, batch.nbytes / batch.num_rows)
        while (k := int(np.searchsorted(cuts, lo + max(0.0, size - held_bytes) / row_bytes))) < len(cuts):
            cut = int(cuts[k])
            yield pa.Table.from_batches([*held, batch.slice(lo, cut - lo)])
            held, held_bytes, lo = [], 0.0, cut
        held.append(batch.slice(lo))
        held_bytes += (batch.num_rows - lo) * row_bytes
    if held:
        yield pa.Table.from_batches(held)
