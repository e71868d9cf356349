"""Spark session setup, tuning settings and materialization of intermediate results to shared storage."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.folders import input_bytes, get_fs_and_path

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)
_materialized: WeakSet[DataFrame] = WeakSet()


@dataclass(frozen=True)
class Setting:
    """An integer tuning setting that ``spark.conf`` can override. Affects work distribution, never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Symbols with more rows than this are split into blocks of this size. The default is 40 years of weekdays.
SERIES_ROWS = Setting("spark.barflow.seriesRows", 10_000)
# Client bursts with more requests than this use a distributed sort and have their timestamps packed.
BURST_ROWS = Setting("spark.barflow.burstRows", 10_000)
# Number of packed timestamps (8 bytes each) that one task processes for such a burst.
LEG_ROWS = Setting("spark.barflow.legRows", 25_000_000)
# Watchlists with more entries than this are split into tiles before symbol pairs are generated.
TILE_ENTRIES = Setting("spark.barflow.tileEntries", 256)
# Number of hash buckets for symbols and users in a new store; 0 derives it from the size of the first write.
STORE_BUCKETS = Setting("spark.barflow.storeBuckets", 0)
# Target input bytes per window or merge task, and per shard in a new store.
TASK_BYTES = Setting("spark.barflow.taskBytes", 8 * 1024 * 1024)
# If any shard has more rows than this, the table is shuffled instead of processed shard by shard.
SHARD_ROWS = Setting("spark.barflow.shardRows", 1_500_000)
# Number of graph edges that one task merges at a time.
TASK_LINKS = Setting("spark.barflow.taskLinks", 1_000_000)
# Maximum measured size of a lookup table for a broadcast join.
BROADCAST_BYTES = Setting("spark.barflow.broadcastBytes", 32 * 1024 * 1024)


def create_session_builder(app_name: str = "barflow") -> SparkSession.Builder:
    """Create a session builder with the recommended settings. Results do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Window functions are expensive per byte, so even small shuffle partitions justify their own task.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128KB")
        # Each load or micro-batch runs many small plans; keep their generated code cached across runs.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
    )


@contextmanager
def shuffles_sized_for(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count to suit the file size of the largest of ``inputs``.

    Adaptive query execution still coalesces small partitions and splits skewed join partitions.
    """
    spark = inputs[0].sparkSession
    previous_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    required_partitions = math.ceil(
        max(map(input_bytes, inputs)) / TASK_BYTES.get(spark)
    )
    if required_partitions <= int(
        previous_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        yield
        return
    spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)
    try:
        yield
    finally:
        if previous_partitions is None:
            spark.conf.unset(_INITIAL_PARTITIONS_KEY)
        else:
            spark.conf.set(_INITIAL_PARTITIONS_KEY, previous_partitions)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; that session gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = temp_folder = tempfile.mkdtemp(prefix="barflow-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current staging directory, or under the shared directory if there is none."""
    parent = _staging_folder.get() or f"{get_shared_folder(spark)}/barflow"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def write_and_reread(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _materialize_into(df: DataFrame, staging_folder: str | None) -> DataFrame:
    if staging_folder:
        materialized_df = write_and_reread(
            df, f"{staging_folder}/rows-{uuid.uuid4().hex}"
        )
    else:
        get_shared_folder(df.sparkSession)
        materialized_df = df.checkpoint()
    _materialized.add(materialized_df)
    return materialized_df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to the shared directory, so that it survives executor loss.

    Inside :func:`staging`, the data is kept until the context exits. Otherwise it is a checkpoint that Spark cleans up.
    """
    return df if df in _materialized else _materialize_into(df, _staging_folder.get())


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Apply :func:`materialize` to the result of ``build_fn`` and delete any intermediate data it staged."""
    outer_staging_folder = _staging_folder.get()
    with staging(spark):
        return _materialize_into(build_fn(), outer_staging_folder)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Store a job's intermediate results in a new staging directory that is deleted on exit."""
    staging_folder = new_temp_path(spark, "staging")
    token = _staging_folder.set(staging_folder)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        fs, staging_path = get_fs_and_path(spark, staging_folder)
        fs.delete(staging_path, True)
