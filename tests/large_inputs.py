"""Helpers for exercising the large-input code paths with small tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession

from barflow.operators import indicators
from barflow.session import STORE_BUCKETS, TASK_BYTES
from barflow.sources.inputs import INPUT_SCHEMAS
from tests.helpers import get_physical_plan, settings, create_duckdb_connection


@contextmanager
def as_if_large(spark: SparkSession, data_dir: str, folder: Path) -> Iterator[str]:
    """Yield the path to a copy of the tables with a few months of prices.

    The session is configured so that the prices need four tasks while there are only two shuffle partitions.
    On exit, asserts that every indicator pass used a bucketed scan or a partition count derived from its input.
    """
    conn = create_duckdb_connection(data_dir)
    for name in INPUT_SCHEMAS:
        date_filter = "WHERE date >= '2025-03-01'" if name == "raw_prices" else ""
        conn.sql(f"SELECT * FROM {name} {date_filter}").write_parquet(
            f"{folder}/{name}.parquet"
        )
    task_bytes = (folder / "raw_prices.parquet").stat().st_size // 4 + 1
    with (
        settings(
            spark,
            {
                TASK_BYTES.key: task_bytes,
                STORE_BUCKETS.key: 2,
                "spark.sql.shuffle.partitions": 2,
            },
        ),
        patch.object(
            indicators, "_with_recurrence", wraps=indicators._with_recurrence
        ) as recurrence_spy,
    ):
        yield str(folder)
        plans = [
            get_physical_plan(call.args[0].groupBy("symbol").count())
            for call in recurrence_spy.call_args_list
        ]
    partitioning_sources = [
        re.search(r"Bucketed: true|REPARTITION_BY_NUM|ENSURE_REQUIREMENTS", plan)[0]
        for plan in plans
    ]
    assert (
        partitioning_sources and "ENSURE_REQUIREMENTS" not in partitioning_sources
    ), partitioning_sources
