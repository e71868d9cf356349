"""The store: a root directory that contains all tables of a price service."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.sources import folders, schemas
from barflow.sources.schemas import BAR_KEY, STRING
from barflow.sources.tables import (
    BucketLayout,
    Table,
    TableSpec,
    partition_by_day,
    partition_by_quarter,
    partition_by_value,
)

# Log tables are partitioned by run ID, so a rerun overwrites only its own rows.
_RUN_ID_PARTITION = partition_by_value("run_id", STRING)

PRICES = TableSpec(
    "raw_prices",
    schemas.PRICES,
    [partition_by_quarter("date")],
    BAR_KEY,
    bucketed=True,
    sharded=True,
)
INDICATORS = TableSpec(
    "technical_indicators",
    schemas.INDICATORS,
    [partition_by_quarter("date")],
    BAR_KEY,
    bucketed=True,
    sharded=True,
)
FINDINGS = TableSpec(
    "data_quality_report",
    schemas.FINDINGS,
    [partition_by_day("checked_at"), _RUN_ID_PARTITION],
    ["check_name", "symbol"],
)
AUDIT_LOG = TableSpec(
    "procedure_audit_log",
    schemas.AUDIT_LOG,
    [partition_by_day("started_at")],
    ["started_at"],
)
WATCHLISTS = TableSpec("watchlists", schemas.WATCHLISTS, [], ["uid"], bucketed=True)
FAILED_FETCHES = TableSpec(
    "failed_fetches",
    schemas.FAILED_FETCHES,
    [_RUN_ID_PARTITION],
    ["asset_type", "fetch_id"],
)
REJECTED_RECORDS = TableSpec(
    "rejected_records", schemas.REJECTED_RECORDS, [_RUN_ID_PARTITION], ["record_id"]
)
BATCH_REPORTS = TableSpec(
    "batch_reports", schemas.BATCH_REPORTS, [_RUN_ID_PARTITION], ["batch_id"]
)
RESTATEMENTS = TableSpec(
    "restatements", schemas.RESTATEMENTS, [_RUN_ID_PARTITION], ["symbol"]
)

CORE_TABLES = (PRICES, INDICATORS, FINDINGS, AUDIT_LOG)
ALL_TABLES = (
    *CORE_TABLES,
    WATCHLISTS,
    FAILED_FETCHES,
    REJECTED_RECORDS,
    BATCH_REPORTS,
    RESTATEMENTS,
)


def overwrite_run_rows(log_table: Table, df: DataFrame, run_id: str) -> None:
    """Write ``df`` to a log table, overwriting any rows from an earlier attempt of the same run."""
    log_table.replace_partitions(df.withColumn("run_id", F.lit(run_id)))


class Store:
    """The tables under ``root``. Each is created by :meth:`set_up` or on first write."""

    def __init__(self, spark: SparkSession, root: str):
        if re.search(r"[][{}*?\\]", root):
            raise ValueError(
                f"Spark would read {root} as a pattern, so it cannot name a store"
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = BucketLayout(spark, f"{self.root}/layout")

    def exists(self) -> bool:
        """Return whether the root directory exists and is non-empty."""
        return bool(folders.list_entry_names(self.spark, self.root))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec, self.layout)

    def set_up(self) -> None:
        """Create the price, indicator, findings and audit tables if they do not exist."""
        for spec in CORE_TABLES:
            self.table(spec).create()

    def findings_of(self, run_id: str) -> DataFrame:
        """Read the findings of one run without listing the files of all other runs."""
        # Special characters are escaped in partition paths, so match them with a wildcard.
        pattern = (
            f"{self.findings.path}/day=*/run_id={re.sub('[^A-Za-z0-9-]+', '*', run_id)}"
        )
        return self.findings.read(
            F.col("run_id") == run_id, folders.glob_paths(self.spark, pattern)
        )

    @property
    def prices(self) -> Table:
        return self.table(PRICES)

    @property
    def indicators(self) -> Table:
        return self.table(INDICATORS)

    @property
    def findings(self) -> Table:
        return self.table(FINDINGS)

    @property
    def audit_log(self) -> Table:
        return self.table(AUDIT_LOG)

    @property
    def watchlists(self) -> Table:
        return self.table(WATCHLISTS)

    @property
    def failed_fetches(self) -> Table:
        return self.table(FAILED_FETCHES)

    @property
    def rejected_records(self) -> Table:
        return self.table(REJECTED_RECORDS)

    @property
    def batch_reports(self) -> Table:
        return self.table(BATCH_REPORTS)

    @property
    def restatements(self) -> Table:
        return self.table(RESTATEMENTS)
