"""Helpers for aligning daily series to a shared calendar as vectors and converting them to NumPy matrices."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_by_date(value: Column | str) -> Column:
    """Aggregate a symbol's rows into a map from ``date`` (days since the Unix epoch) to ``value``."""
    return F.map_from_entries(F.collect_list(F.struct(F.unix_date("date"), value)))


def align_to_calendar(series_df: DataFrame, map_col: str) -> Column:
    """Convert the :func:`collect_by_date` column ``map_col`` to an array with one element per date in ``series_df``."""
    calendar = (
        series_df.select(F.explode(F.map_keys(map_col)).alias("day"))
        .agg(F.collect_set("day"))
        .first()[0]
    )
    days = F.from_json(F.lit(json.dumps(sorted(calendar))), "array<int>")
    return F.transform(days, lambda day: F.try_element_at(map_col, day))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length arrays as the rows of a matrix. Nulls become NaN."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``k`` scores in each row, excluding scores of ``-inf``."""
    k = min(k, scores.shape[1])
    col_indices = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
    row_indices = np.arange(len(scores)).repeat(k)
    is_valid = scores[row_indices, col_indices] > -np.inf
    return row_indices[is_valid], col_indices[is_valid]
