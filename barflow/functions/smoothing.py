"""Exponential smoothing with rounding at every step, which window functions cannot express."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from barflow.functions.rounding import round_array


def compute_ema(
    units: np.ndarray, start_offsets: np.ndarray, spans: Sequence[int]
) -> np.ndarray:
    """Compute the exponential moving average (EMA) of concatenated series, returning one row per span.

    ``start_offsets`` gives the index in ``units`` where each series begins. The EMA is seeded with the
    first value, uses a smoothing factor of ``2 / (span + 1)`` and is rounded to integer units at each
    step. NaN propagates to the end of its series. The loop is vectorized across series, so it runs
    once per day of the longest series rather than once per row.
    """
    lengths = np.diff(start_offsets, append=len(units))
    offsets_by_length = start_offsets[np.argsort(-lengths)]
    active_counts = len(start_offsets) - np.cumsum(np.bincount(lengths))
    span = np.asarray(spans, dtype=float)[:, None]

    ema = np.empty((len(spans), len(units)))
    ema[:, start_offsets] = units[start_offsets]
    for step in range(1, lengths.max()):
        indices = offsets_by_length[: active_counts[step]] + step
        ema[:, indices] = round_array(
            (2 * units[indices] + (span - 1) * ema[:, indices - 1]) / (span + 1)
        )
    return ema


def rebatch_by_series(
    batches: Iterable[pa.RecordBatch], start_flag_col: str, target_rows: int = 250_000
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup ordered batches into tables of about ``target_rows`` rows without splitting any series.

    Yields each table with the start offsets of its series, as marked by ``start_flag_col``.
    """
    buffer: list[pa.RecordBatch] = []

    def flush() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        return table.drop_columns(start_flag_col), np.flatnonzero(
            table[start_flag_col].to_numpy()
        )

    for batch in batches:
        start_offsets = np.flatnonzero(
            batch[start_flag_col].to_numpy(zero_copy_only=False)
        )
        if len(start_offsets) and sum(map(len, buffer)) >= target_rows:
            buffer.append(batch.slice(0, start_offsets[-1]))
            yield flush()
            buffer.append(batch.slice(start_offsets[-1]))
        elif len(batch):
            buffer.append(batch)
    if buffer:
        yield flush()
