"""File system utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, folder: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a directory."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of a directory, including its file system scheme."""
    fs, path = get_fs_and_path(spark, folder)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, folder: str) -> bool:
    fs, path = get_fs_and_path(spark, folder)
    return fs.exists(path)


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, path = get_fs_and_path(spark, file_path)
    fs.createNewFile(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    fs, path = get_fs_and_path(spark, pattern)
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(path))
    return [entry.toString() for entry in matches or []]


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    return [entry.rpartition("/")[2] for entry in glob_paths(spark, f"{folder}/*")]


def _get_file_relations(rows: DataFrame) -> list[JavaObject]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    )
    return [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]


def input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest file source of ``rows``, without triggering a Spark job."""
    return max(
        (int(relation.sizeInBytes()) for relation in _get_file_relations(rows)),
        default=0,
    )


def count_input_shards(rows: DataFrame, key: str) -> int:
    """Return the largest shard count among sources of ``rows`` sharded by ``key``, or 0. Triggers no Spark job."""
    bucket_specs = [
        relation.bucketSpec().get()
        for relation in _get_file_relations(rows)
        if relation.bucketSpec().isDefined()
    ]
    return max(
        (
            spec.numBuckets()
            for spec in bucket_specs
            if spec.bucketColumnNames().mkString(",") == key
        ),
        default=0,
    )
