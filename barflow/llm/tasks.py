"""Running Python over Arrow batches in bounded memory, and the hashing that such code needs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# About how much data is turned into Python objects, or back, at a time.
_SLICE_BYTES = 4 << 20
_SLICE_ROWS = 10_000


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of no more than about ``size`` bytes."""
    for batch in batches:
        step = max(1, len(batch) * size // max(batch.nbytes, 1))
        yield from (batch.slice(start, step) for start in range(0, len(batch), step))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of a few megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if hasattr(value, "__len__"))
        if size >= _SLICE_BYTES or len(held) >= _SLICE_ROWS:
            yield pa.record_batch(list(zip(*held)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch(list(zip(*held)), schema=schema)


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], columns: str
) -> DataFrame:
    """Stream each partition through ``work``, which takes tuples and yields tuples with the given ``columns``."""
    schema = DataType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(work(batches_to_rows(batches)), arrow_schema)

    # Query plans show this name.
    in_batches.__name__ = getattr(work, "func", work).__name__
    return rows.mapInArrow(in_batches, schema)


def make_row_udf(
    prepare: Callable[[], Callable], result_type: str
) -> Callable[..., Column]:
    """A column function of one struct. Each task calls ``prepare`` once, and its result on the fields of each row."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for structs in batches:
            yield pa.array(
                list(
                    starmap(
                        function,
                        batches_to_rows([pa.RecordBatch.from_struct_array(structs)]),
                    )
                ),
                arrow_type,
            )

    in_batches.__name__ = prepare.__name__
    return F.arrow_udf(in_batches, data_type)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly and one to one. The constants are those of the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_windows(items: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive unsigned items. Fewer items are one window, and none are no window."""
    width = max(1, min(width, len(items)))
    count = len(items) - width + 1
    hashes = np.full(count, width, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += items[offset : offset + count]
    return mix64(hashes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it, as the first does."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; several times faster than ``np.unique`` on a document's worth."""
    values = np.sort(values)
    return values[is_run_start(values)]
