"""Partitioned Parquet tables with an explicit schema.

Updates use Spark's dynamic partition overwrite to rewrite only the affected partitions. Existing files
are kept until the whole job succeeds, so executor loss or a rejected row leaves the table unchanged.
Concurrent writers are not supported. Reads never create or modify anything.

In a large store, the price and indicator tables are also sharded identically by symbol (Spark bucketing).
A task can then read, recompute, merge and write one shard without shuffling any stored rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from barflow.functions.dates import utc_day
from barflow.operators.merge import (
    conform_to_schema,
    upsert_all_columns,
    upsert_columns,
)
from barflow.operators.skew import lookup_join
from barflow.session import (
    SHARD_ROWS,
    STORE_BUCKETS,
    TASK_BYTES,
    new_temp_path,
    materialize,
    staging,
)
from barflow.sources import folders, views
from barflow.sources.schemas import DATE, INT
from barflow.sources.shards import ShardedFolder

# The bucket count is the square root of the store size in this unit: 7 for 100 MB, 700 for 1 TB. This keeps
# growth sublinear for both the file count and the amount of data that a single correction rewrites.
_BUCKET_UNIT_BYTES = 2_000_000
# Maximum number of partition paths or keys passed explicitly to a scan. Above this, only a filter or join is used.
_MAX_LISTED_PARTITIONS = 500
# Each shard has one file per quarter. A store that would need more shards than this is unsharded and shuffles instead.
_MAX_SHARDS = 4096


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column, computed by applying ``derive`` to the table column ``source``."""

    name: str
    data_type: DataType
    source: str
    derive: Callable[[Column], Column] = lambda col: col

    def column(self) -> Column:
        return self.derive(F.col(self.source))


def partition_by_quarter(day: str) -> PartitionSpec:
    """Partition by the calendar quarter of a date column."""
    return PartitionSpec("quarter", DATE, day, lambda col: F.trunc(col, "quarter"))


def partition_by_day(ts: str) -> PartitionSpec:
    """Partition by the UTC date of a timestamp column."""
    return PartitionSpec("day", DATE, ts, utc_day)


def _partition_by_hash(key: str, num_buckets: int) -> PartitionSpec:
    """Hash-partition by ``key`` into a fixed number of buckets."""
    return PartitionSpec(
        "bucket", INT, key, lambda col: F.pmod(F.hash(col), F.lit(num_buckets))
    )


def partition_by_value(name: str, data_type: DataType) -> PartitionSpec:
    """Partition by the value of a column."""
    return PartitionSpec(name, data_type, name)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical layout.

    ``cluster_by`` is both the sort order within a partition and the upsert key. If ``bucketed`` is set, a large
    store also hash-partitions the table by the first of those columns, enabling partition pruning by key.
    If ``sharded`` is set too, the files in each bucket are further split by that column using Spark bucketing.
    """

    name: str
    schema: StructType
    partitions: Sequence[PartitionSpec]
    cluster_by: Sequence[str]
    bucketed: bool = False
    sharded: bool = False


class BucketLayout:
    """A store's bucket and shard counts per key column, fixed permanently on the first write with that key."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._configured = STORE_BUCKETS.get(spark)
        self._buckets: dict[str, int] = {}

    def buckets(self, key: str) -> int | None:
        """Return the bucket count for a key column, or None if it has not been set."""
        if key not in self._buckets:
            markers = (
                name.partition("=")
                for name in folders.list_entry_names(self.spark, self.folder)
            )
            self._buckets = {
                name: int(value) for name, _, value in markers if value.isdigit()
            }
        return self._buckets.get(key)

    def shards(self, key: str) -> int:
        """Return the shard count for a key column (a multiple of its bucket count), or 0 if it is unsharded."""
        return self._buckets.get(f"{key}.shards", 0) if self.buckets(key) else 0

    def decide(self, key: str, table_path: str, initial_df: DataFrame) -> None:
        """Record the bucket count if unset, using the configured value or else the input size of ``initial_df``.

        A table that has data but no recorded count was written without buckets and remains unbucketed.
        """
        if self.buckets(key) is None:
            size_bytes = folders.input_bytes(initial_df)
            num_buckets = self._configured or max(
                1, math.isqrt(size_bytes // _BUCKET_UNIT_BYTES)
            )
            existing_partitions = folders.glob_paths(self.spark, f"{table_path}/*=*")
            num_tasks = math.ceil(size_bytes / TASK_BYTES.get(self.spark))
            if 1 < num_tasks <= _MAX_SHARDS and not existing_partitions:
                num_shards = num_buckets * math.ceil(
                    max(num_tasks, self.spark.sparkContext.defaultParallelism)
                    / num_buckets
                )
                folders.touch(self.spark, f"{self.folder}/{key}.shards={num_shards}")
            folders.touch(
                self.spark,
                f"{self.folder}/{key}={1 if existing_partitions else num_buckets}",
            )


class Table:
    """A Parquet table at ``path``, defined by ``spec``. Reads return no rows until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, layout: BucketLayout
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._layout = layout
        self._key = spec.cluster_by[0]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._write(self._scan([]), "ignore")

    def read(
        self, where: Column | None = None, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current contents of the table, selecting the declared columns.

        ``where`` may reference partition columns. If ``paths`` is given, file listing is limited to those directories.
        """
        if paths is None:
            paths = [self.path] if folders.exists(self.spark, self.path) else []
        stored_df = self._scan(paths)
        return (stored_df if where is None else stored_df.filter(where)).select(
            *self.spec.schema.names
        )

    def read_by_shard(self, where: Column | None = None) -> DataFrame:
        """Read with a bucketed scan, so that per-key jobs can compute and write their results without a shuffle.

        Falls back to :meth:`read` if the table is unsharded or a shard exceeds ``SHARD_ROWS``, e.g. due to a hot key.
        """
        if not self._shards or not folders.exists(self.spark, self.path):
            return self.read(where)
        stored_df = self._sharded_folder.read(self.spark)
        stored_df = (stored_df if where is None else stored_df.filter(where)).select(
            *self.spec.schema.names
        )
        shard_sizes_df = stored_df.groupBy(
            _partition_by_hash(self._key, self._shards).column()
        ).count()
        is_within_limit = (
            shard_sizes_df.agg(F.max("count")).first()[0] or 0
        ) <= SHARD_ROWS.get(self.spark)
        return stored_df if is_within_limit else self.read(where)

    def read_part(self, key: str | None = None, since: date | None = None) -> DataFrame:
        """Read rows filtered by an optional ``key`` and inclusive start date, using partition pruning."""
        predicate = F.lit(True)
        if key is not None:
            predicate &= F.col(self._key) == key
            if bucket_partition := self._levels.get("bucket"):
                predicate &= F.col(bucket_partition.name) == bucket_partition.derive(
                    F.lit(key)
                )
        if since is not None:
            date_partition = self.spec.partitions[0]
            predicate &= (F.col(date_partition.source) >= since) & (
                F.col(date_partition.name) >= date_partition.derive(F.lit(since))
            )
        return self.read(predicate)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read all partitions that rows of ``df`` could belong to, based on the columns it has."""
        return self._locate(df)[0]

    def read_matching(self, keys: DataFrame, by_shard: bool = False) -> DataFrame:
        """Semi-join the table with the distinct ``keys``, using all columns of ``keys`` as the join key.

        Files are sorted by the first key column, so for a small key set predicate pushdown skips most of each file.
        ``by_shard`` reads as in :meth:`read_by_shard`; keys that are not broadcast are shuffled to their shards.
        """
        stored_df, key_count = self._locate(keys, by_shard)
        if key_count <= _MAX_LISTED_PARTITIONS and self._key in keys.columns:
            stored_df = stored_df.filter(
                F.col(self._key).isin(
                    [row[0] for row in keys.select(self._key).collect()]
                )
            )
        join_fn = (
            stored_df.join
            if self._comes_by_shard(stored_df)
            else partial(lookup_join, stored_df)
        )
        return join_fn(keys, keys.columns, "left_semi").select(*self.spec.schema.names)

    def append(self, df: DataFrame, tasks: int | None = None) -> None:
        """Append ``df``. ``tasks`` sets the number of write tasks, for small inputs that span many partitions."""
        self._write(self._clustered(df, tasks), "append")

    def append_few(self, df: DataFrame) -> None:
        """Append a small DataFrame without shuffling it."""
        self._write(self._with_folders(df), "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions that ``df`` has rows for. This operation is idempotent."""
        self._write(self._clustered(df), "overwrite")

    def merge(
        self, source: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Overwrite the affected partitions with ``merge_fn(target_df, source)`` and return the source row count."""
        with staging(self.spark):
            source = self._staged(source)
            target_df, row_count = self._locate(source, by_shard=True)
            if row_count:
                self.replace_partitions(merge_fn(target_df, source))
        return row_count

    def upsert(self, source: DataFrame, keep_if_null: Collection[str] = ()) -> int:
        """Upsert the columns present in ``source`` and return its row count. Table keys must be unique."""
        return self.merge(
            source,
            partial(
                upsert_columns, keys=self.spec.cluster_by, keep_if_null=keep_if_null
            ),
        )

    def upsert_all(self, sources: Sequence[DataFrame]) -> list[int]:
        """Upsert each source in order, as in :meth:`upsert`, but rewrite the affected partitions only once."""
        keys = self.spec.cluster_by
        with staging(self.spark):
            sources = [self._staged(source) for source in sources]
            source_keys_df = reduce(
                DataFrame.union, [source.select(*keys) for source in sources]
            )
            target_df, row_count = self._locate(source_keys_df, by_shard=True)
            if row_count:
                self.replace_partitions(upsert_all_columns(target_df, sources, keys))
            return [source.count() for source in sources]

    def upsert_within(
        self,
        scope: DataFrame | None,
        source: DataFrame,
        keep_if_null: Collection[str] = (),
    ) -> None:
        """Upsert a source whose rows all belong to the partitions of ``scope``, or to any partition if it is None.

        Unlike :meth:`upsert`, this rewrites every partition in scope, but avoids staging the source first.
        """
        target_df = (
            self.read_by_shard()
            if scope is None
            else self._locate(scope, by_shard=True)[0]
        )
        self.replace_partitions(
            upsert_columns(
                target_df, self._own_columns(source), self.spec.cluster_by, keep_if_null
            )
        )

    @property
    def _levels(self) -> dict[str, PartitionSpec]:
        partitions = list(self.spec.partitions)
        num_buckets = (self.spec.bucketed and self._layout.buckets(self._key)) or 1
        # Dynamic partition overwrite requires at least one partition column, even with a single bucket.
        if not partitions or num_buckets > 1:
            partitions.append(_partition_by_hash(self._key, num_buckets))
        return {partition.name: partition for partition in partitions}

    @property
    def _shards(self) -> int:
        return self._layout.shards(self._key) if self.spec.sharded else 0

    @property
    def _stored_schema(self) -> StructType:
        declared_schema = self.spec.schema
        partition_fields = [
            StructField(name, partition.data_type)
            for name, partition in self._levels.items()
        ]
        return StructType(
            [
                *declared_schema,
                *(
                    field
                    for field in partition_fields
                    if field.name not in declared_schema.names
                ),
            ]
        )

    @property
    def _sharded_folder(self) -> ShardedFolder:
        return ShardedFolder(
            self.path,
            self._stored_schema,
            self.spec.cluster_by,
            self._shards,
            list(self._levels),
        )

    def _comes_by_shard(self, df: DataFrame) -> bool:
        return 0 < self._shards == folders.count_input_shards(df, self._key)

    def _staged(self, source: DataFrame) -> DataFrame:
        """Materialize ``source`` and select the table's columns, preserving sharding that matches the table's."""
        if not self._comes_by_shard(source):
            return self._own_columns(materialize(source))
        conformed_df = self._own_columns(source)
        staging_folder = ShardedFolder(
            new_temp_path(self.spark, "source"),
            conformed_df.schema,
            self.spec.cluster_by,
            self._shards,
        )
        staging_folder.write(conformed_df)
        return staging_folder.read(self.spark)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema.toNullable())
        return (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )

    def _locate(self, df: DataFrame, by_shard: bool = False) -> tuple[DataFrame, int]:
        """Return the stored rows in the partitions of ``df`` and the row count of ``df``, scanning ``df`` once."""
        partitions = self._levels
        prunable_partitions = [
            partition
            for partition in partitions.values()
            if partition.source in df.columns
        ]
        row_count, *partition_values = df.agg(
            F.count("*"),
            *[F.collect_set(partition.column()) for partition in prunable_partitions],
        ).first()
        partition_globs = dict.fromkeys(partitions, "*")
        partition_filter = F.lit(True)
        for partition, values in zip(prunable_partitions, partition_values):
            partition_globs[partition.name] = "{" + ",".join(map(str, values)) + "}"
            partition_filter &= F.col(partition.name).isin(values)
        if by_shard and 0 < row_count <= self._shards * SHARD_ROWS.get(self.spark):
            return self.read_by_shard(partition_filter), row_count
        if (
            not prunable_partitions
            or math.prod(map(len, partition_values)) > _MAX_LISTED_PARTITIONS
        ):
            return self.read(partition_filter), row_count
        pattern = "/".join(
            f"{name}={value_glob}" for name, value_glob in partition_globs.items()
        )
        return (
            self.read(paths=folders.glob_paths(self.spark, f"{self.path}/{pattern}")),
            row_count,
        )

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df,
            StructType(
                [field for field in self.spec.schema if field.name in df.columns]
            ),
        )

    def _with_folders(self, df: DataFrame) -> DataFrame:
        if self.spec.bucketed:
            self._layout.decide(self._key, self.path, df)
        partition_exprs = {
            name: partition.column() for name, partition in self._levels.items()
        }
        return conform_to_schema(df, self.spec.schema).withColumns(partition_exprs)

    def _clustered(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        """Repartition and sort for writing. Evaluates ``df`` once, unlike a range sort, yet splits large partitions."""
        output_df = self._with_folders(df)
        partition_cols = list(self._levels)
        if self._shards:
            return (
                output_df
                if self._comes_by_shard(df)
                else output_df.hint("rebalance", self._shards, self._key)
            )
        repartitioned_df = (
            output_df.repartition(tasks, *partition_cols)
            if tasks
            else output_df.hint("rebalance", *partition_cols)
        )
        return repartitioned_df.sortWithinPartitions(
            *partition_cols, *self.spec.cluster_by
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        if self._shards and mode != "ignore":
            self._sharded_folder.write(df, overwrite=mode == "overwrite")
        else:
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, mode=mode, partitionBy=list(self._levels))
        views.refresh_dependent_views(self.spark, self.path)
