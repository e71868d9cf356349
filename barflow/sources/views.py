"""SQL views over stored tables, refreshed automatically after writes from this application.

A view caches its file listing when it is created, so it is recreated whenever one of its tables changes.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

_view_registry: dict[
    tuple[SparkSession, str], tuple[Collection[str], Callable[[], DataFrame]]
] = {}


def register_auto_refresh_view(
    name: str, table_paths: Collection[str], read_fn: Callable[[], DataFrame]
) -> None:
    """Register the result of ``read_fn`` as temporary view ``name``, refreshed after each write to ``table_paths``."""
    df = read_fn()
    df.createOrReplaceTempView(name)
    _view_registry[df.sparkSession, name] = table_paths, read_fn


def refresh_dependent_views(spark: SparkSession, table_path: str) -> None:
    """Recreate the views that depend on a table, skipping any that have been dropped."""
    for (session, name), (table_paths, read_fn) in list(_view_registry.items()):
        is_affected = (
            table_path in table_paths and session.sparkContext is spark.sparkContext
        )
        if is_affected and session.catalog.tableExists(name):
            read_fn().createOrReplaceTempView(name)
