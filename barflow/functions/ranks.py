"""Exact order statistics, aggregated over rows with ``position`` and ``group_size`` columns.

Spark's built-in exact percentile buffers the whole group in memory. These aggregates use constant memory.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.dates import floor_div


def median(value: Column) -> Column:
    """Return the median, averaging the two middle values of an even-sized group."""
    is_middle = F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1
    return F.avg(F.when(is_middle, value))


def nearest_rank_percentile(value: Column, percent: int) -> Column:
    """Return the nearest-rank percentile: the value at position ``ceil(group_size * percent / 100)``."""
    return F.max(
        F.when(
            F.col("position") == floor_div(F.col("group_size") * percent + 99, 100),
            value,
        )
    )
