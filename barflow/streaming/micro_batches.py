"""Micro-batch utilities shared by all streams.

Stream state is kept in store tables and updated with the batch operators, so late data is never
dropped and skewed keys are split just as in a batch job. After a restart, Spark retries the unfinished
micro-batch with the same batch ID, so every step is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from barflow.session import staging
from barflow.sources.schemas import LONG
from barflow.sources.store import Store

MICRO_BATCH_COLUMN = "micro_batch"


@dataclass(frozen=True)
class MicroBatch:
    """The rows received since the previous batch, with a callback to check whether the stream is stopping."""

    stream: str
    number: int
    rows: DataFrame
    is_stopping: Callable[[], bool]

    @property
    def run_id(self) -> str:
        """The ID under which the batch is logged, stable across retries."""
        return f"{self.stream}-{self.number}"

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the batch ID column, so that a retry can distinguish this batch's rows from older ones."""
        return df.withColumn(MICRO_BATCH_COLUMN, F.lit(self.number).cast(LONG))


def add_batch_id_field(schema: StructType) -> StructType:
    """Return ``schema`` extended with the batch ID field that :meth:`MicroBatch.stamp` adds."""
    return StructType([*schema, StructField(MICRO_BATCH_COLUMN, LONG)])


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The query triggers every ``interval`` or, if that is None, processes all available input and stops.
    The checkpoint is kept inside the store because batch IDs are used in partition paths there.
    """
    queries: list[StreamingQuery] = []

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(store.spark):
            process_batch(
                MicroBatch(
                    name,
                    batch_id,
                    batch_df,
                    is_stopping=lambda: not all(query.isActive for query in queries),
                )
            )

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{store.root}/streams/{name}"
    )
    queries.append(writer.trigger(**trigger).start())
    return queries[0]
