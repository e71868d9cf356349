"""Moving averages over long window frames, without a cost proportional to the frame length."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_trailing_means(
    df: DataFrame, window: WindowSpec, value_col: str, lengths: Mapping[str, int]
) -> DataFrame:
    """Add a trailing ``avg(value_col)`` column for each entry of ``lengths`` (column name to row count).

    Spark re-aggregates a sliding frame for every row. To avoid that, only one short frame is summed, and
    each longer sum is built from lagged shorter sums: 200 rows are 4 x 50, and 50 rows are 5 x 10.
    Unlike with a cumulative sum, an outlier cannot corrupt the result once it has left the frame.
    """
    base_length = math.gcd(*lengths.values())
    sums_df = df.withColumns(
        {
            f"_sum_{base_length}": F.sum(F.coalesce(value_col, F.lit(0.0))).over(
                window.rowsBetween(1 - base_length, 0)
            ),
            "_values_so_far": F.count(value_col).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    computed_lengths = [base_length]
    for length in sorted(set(lengths.values()) - {base_length}):
        stride = max(shorter for shorter in computed_lengths if length % shorter == 0)
        lagged_sums = [
            F.lag(f"_sum_{stride}", offset, 0.0).over(window)
            for offset in range(stride, length, stride)
        ]
        sums_df = sums_df.withColumn(
            f"_sum_{length}", sum(lagged_sums, F.col(f"_sum_{stride}"))
        )
        computed_lengths.append(length)

    counts = {
        n: F.col("_values_so_far") - F.lag("_values_so_far", n, 0).over(window)
        for n in computed_lengths
    }
    means = [
        F.try_divide(f"_sum_{n}", counts[n]).alias(name) for name, n in lengths.items()
    ]
    return sums_df.select(*df.columns, *means)
