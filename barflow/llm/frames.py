"""Column and DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.skew import broadcast_if_small, lookup_join
from barflow.session import new_temp_path, staging, write_and_reread

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str = "text") -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often array functions reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Return a 16-byte join key hashed from the document's id (which may be null) and text."""
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64("text")))).alias("key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so that their names cannot collide with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing existing columns of the same name."""
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns |= {name: column.alias(name) for name, column in new_columns.items()}
    return df.select(*columns.values())


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the documents, packed as ``row``, to ``results``, which must have at most one row per ``key``.

    The documents are shuffled only if the measured size of the results is too large to broadcast.
    """
    return lookup_join(
        documents.select(document_key(), pack_row()),
        broadcast_if_small(results),
        ["key"],
        "left",
    )


def settle(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` in the shared directory and clean up its intermediate data.

    Each step of ``build`` writes a table, from which work can be recomputed after an executor is lost. Shuffle files
    can therefore be deleted as soon as their step ends, and the intermediate tables once the result is written.
    """
    path = new_temp_path(spark, "result")
    previous_cleanup_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with staging(spark):
            return write_and_reread(build(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup_conf)
