"""Read and write Parquet directories as Spark bucketed tables.

Each file belongs to one *shard* (a Spark bucket), determined by the hash of the key. A bucketed scan assigns each
shard to one task, so windows and aggregations by that key need no shuffle. Spark only supports bucketing for catalog
tables, so the directory is registered as an external table for the duration of each call. Files remain plain Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow.sources import folders


@dataclass(frozen=True)
class ShardedFolder:
    """A dataset with ``count`` shards on ``order[0]``. Partition columns (``levels``) come last in ``schema``."""

    path: str
    schema: StructType
    order: Sequence[str]
    count: int
    levels: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files currently in the directory as a bucketed table."""
        with self._in_catalog(spark) as table_name:
            return spark.table(table_name)

    def write(self, df: DataFrame, overwrite: bool = False) -> None:
        """Append ``df``, or overwrite the affected partitions. Each task writes a file per shard it has rows for."""
        with self._in_catalog(df.sparkSession) as table_name:
            df.select(*self.schema.names).write.insertInto(table_name, overwrite)

    @contextmanager
    def _in_catalog(self, spark: SparkSession) -> Iterator[str]:
        table_name = f"spark_catalog.default.barflow_{uuid.uuid4().hex}"
        location = (
            folders.qualify_path(spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.levels)})" if self.levels else ""
        )
        # Discover partitions from the directory layout. A separate session keeps this setting out of the caller's.
        ddl_session = spark.newSession()
        ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        ddl_session.sql(
            f"""CREATE TABLE {table_name} ({self.schema.toNullable().toDDL()}) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd') {partition_clause}
            CLUSTERED BY ({self.order[0]}) SORTED BY ({", ".join(self.order)}) INTO {self.count} BUCKETS
            LOCATION '{location}'"""
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
