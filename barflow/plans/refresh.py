"""Audited refresh job that runs the quality checks and indicator stages under one run ID.

Each stage writes its output and then appends an audit row, so the audit log doubles as a checkpoint.
Restarting a run with the same ID resumes after its last logged stage. Stages are idempotent, so one
that was interrupted before writing its audit row is simply rerun.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.dates import timestamp_lit, utc_now
from barflow.operators import audit, indicators, quality
from barflow.operators.skew import broadcast_if_small, lookup_join
from barflow.session import materialize, shuffles_sized_for, staging
from barflow.sources.schemas import BAND_COLUMNS, MACD_COLUMNS, RSI_COLUMNS
from barflow.sources.store import Store
from barflow.sources.tables import Table

logger = logging.getLogger(__name__)

# Spark's error class for an externally cancelled job. Cancellation does not count as a stage failure.
_JOB_CANCELLED_ERROR_CLASS = "SPARK_JOB_CANCELLED"


class StageFailedError(RuntimeError):
    """Raised when an indicator stage fails, after the failure is recorded in the audit log."""


def _materialize_profiles(prices: DataFrame) -> DataFrame:
    return materialize(quality.series_profiles(prices, indicators.days_with_values()))


@dataclass(frozen=True)
class Run:
    """Context shared by the stages of a refresh.

    The quality checks always cover all ``prices``. If ``symbols`` is given, the indicator stages recompute only
    those symbols, reading from the store. ``is_stopping`` reports whether the caller, such as a stream, is shutting down.
    ``prices_are_stored`` indicates that ``prices`` is the store's price table, so stages can read it by shard.
    """

    store: Store
    prices: DataFrame
    run_id: str
    now: datetime
    symbols: DataFrame | None = None
    is_stopping: Callable[[], bool] = lambda: False
    single_pass: bool = False
    prices_are_stored: bool = False

    @cached_property
    def all_series(self) -> DataFrame:
        """All ``prices``, read by shard when possible for efficient per-symbol processing."""
        return (
            self.store.prices.read_by_shard() if self.prices_are_stored else self.prices
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """Per-symbol statistics, computed in one scan and shared by the quality checks and the indicators."""
        return _materialize_profiles(self.all_series)

    @cached_property
    def recomputed(self) -> DataFrame:
        """Input prices for the indicator stages, filtered to ``symbols`` if given."""
        return (
            self.all_series
            if self.symbols is None
            else _read_symbol_rows(self.store.prices, self.symbols)
        )

    @cached_property
    def recomputed_profiles(self) -> DataFrame:
        """Profiles of the recomputed symbols, reusing ``profiles`` if the quality checks have already cached it."""
        if self.symbols is None:
            return self.profiles
        if "profiles" in vars(self):
            return lookup_join(self.profiles, self.symbols, ["symbol"], "left_semi")
        return _materialize_profiles(self.recomputed)

    def was_stopped_by(self, error: Exception) -> bool:
        """Return whether the error is due to cancellation or shutdown, in which case a restart should resume the run."""
        if isinstance(error, Py4JJavaError):
            return self.is_stopping() or (
                error.java_exception.getMessage() or ""
            ).startswith(f"[{_JOB_CANCELLED_ERROR_CLASS}]")
        return self.is_stopping() or (
            isinstance(error, PySparkException)
            and error.getCondition() == _JOB_CANCELLED_ERROR_CLASS
        )


@dataclass(frozen=True)
class Stage:
    """A single step of the refresh. ``work`` writes the stage's output and returns its row count.

    Indicator stages also define ``columns``, which returns that output without writing it, so that several
    stages can share one table rewrite.
    """

    name: str
    work: Callable[[Run], int]
    columns: Callable[[Run], DataFrame] | None = None


def new_run_id() -> str:
    """Generate a unique run ID. It is logged because an interrupted run can only be resumed with its ID."""
    run_id = str(uuid.uuid4())
    logger.info("starting run %s", run_id)
    return run_id


def _read_symbol_rows(table: Table, symbols: DataFrame | None) -> DataFrame:
    """Read the table's rows for the distinct ``symbols``, or for all symbols if None."""
    return (
        table.read_by_shard()
        if symbols is None
        else table.read_matching(symbols, by_shard=True)
    )


def _write_findings(run: Run) -> int:
    # A rerun keeps the original timestamp so that it overwrites the same partition, even after midnight.
    previous_checked_at = (
        run.store.findings_of(run.run_id).select(F.unix_micros("checked_at")).first()
    )
    shared_profiles = run.profiles if run.single_pass else None
    findings = quality.build_quality_report(
        run.all_series, run.run_id, run.now, shared_profiles
    )
    if previous_checked_at:
        findings = findings.withColumn(
            "checked_at", F.timestamp_micros(F.lit(previous_checked_at[0]))
        )
    run.store.findings.replace_partitions(findings)
    return run.store.findings_of(run.run_id).count()


def _with_calculated_at(run: Run, columns: DataFrame) -> DataFrame:
    return columns.withColumn("calculated_at", timestamp_lit(run.now))


def _make_upsert_stage(name: str, columns: Callable[[Run], DataFrame]) -> Stage:
    return Stage(
        name,
        lambda run: run.store.indicators.upsert(_with_calculated_at(run, columns(run))),
        columns,
    )


QUALITY = Stage(audit.QUALITY_STAGE, _write_findings)
AVERAGES = _make_upsert_stage(
    audit.AVERAGES_STAGE, lambda run: indicators.moving_averages(run.recomputed)
)
RSI = _make_upsert_stage(audit.RSI_STAGE, lambda run: indicators.rsi(run.recomputed))
MACD = _make_upsert_stage(
    audit.MACD_STAGE,
    lambda run: indicators.macd(_read_symbol_rows(run.store.indicators, run.symbols)),
)
BANDS = _make_upsert_stage(
    audit.BANDS_STAGE, lambda run: indicators.bollinger_bands(run.recomputed)
)

INDICATOR_STAGES = (AVERAGES, RSI, MACD, BANDS)
ALL_STAGES = (QUALITY, *INDICATOR_STAGES)


def _write_audit_rows(
    run: Run,
    started_at: datetime,
    row_counts: Mapping[Stage, int | None],
    error: str | None = None,
) -> None:
    """Append an audit row for each stage in ``row_counts``."""
    count_structs = [
        F.struct(F.lit(stage.name), F.lit(count).cast("long"))
        for stage, count in row_counts.items()
    ]
    audit_rows = run.store.spark.range(1, numPartitions=1).select(
        F.lit(run.run_id).alias("run_id"),
        F.inline(F.array(*count_structs)).alias("procedure_name", "rows_merged"),
        timestamp_lit(started_at).alias("started_at"),
        timestamp_lit(utc_now()).alias("finished_at"),
        F.lit(audit.SUCCESS if error is None else audit.ERROR).alias("status"),
        F.lit(error).alias("error_message"),
    )
    run.store.audit_log.append_few(audit.with_durations(audit_rows))


def run_stage(run: Run, stage: Stage) -> None:
    """Run one stage and record its outcome in the audit log. Failures are then raised, except for the quality stage."""
    started_at = utc_now()
    try:
        with shuffles_sized_for(run.prices):
            row_count = stage.work(run)
    except Exception as error:
        if run.was_stopped_by(error):
            raise
        logger.exception("stage %s of run %s failed", stage.name, run.run_id)
        _write_audit_rows(
            run, started_at, {stage: None}, str(error) or type(error).__name__
        )
        if stage.name != audit.QUALITY_STAGE:
            raise StageFailedError(stage.name) from error
    else:
        _write_audit_rows(run, started_at, {stage: row_count})


def run_indicators_together(run: Run) -> None:
    """Write the output and audit rows of all four indicator stages using one scan and one rewrite instead of four.

    The audit rows share the same timestamps. Failures propagate without an audit row because they cannot be
    attributed to a single stage.
    """
    started_at = utc_now()
    profiles = run.recomputed_profiles
    indicator_rows = indicators.technical_indicators(
        run.recomputed, run.now, sizes=profiles
    )
    # These columns are null on exactly the days for which their stage emits no row, so preserve the stored values.
    run.store.indicators.upsert_within(
        run.symbols,
        indicator_rows,
        keep_if_null=[*RSI_COLUMNS, *MACD_COLUMNS, *BAND_COLUMNS],
    )
    row_counts = profiles.select("days_with_values.*").groupBy().sum().fillna(0).first()
    _write_audit_rows(
        run, started_at, dict(zip(INDICATOR_STAGES, row_counts, strict=True))
    )


def _upsert_independent_stages(run: Run, stages: tuple[Stage, ...]) -> None:
    """Like :func:`run_indicators_together`, for stages that do not depend on each other's output."""
    started_at = utc_now()
    row_counts = run.store.indicators.upsert_all(
        [_with_calculated_at(run, stage.columns(run)) for stage in stages]
    )
    _write_audit_rows(run, started_at, dict(zip(stages, row_counts, strict=True)))


# Maps a run's remaining stages to a function that completes them in one rewrite of the indicator table.
_SINGLE_PASS_RUNNERS: dict[tuple[Stage, ...], Callable[[Run], None]] = {
    INDICATOR_STAGES: run_indicators_together,
    **{
        remaining: partial(_upsert_independent_stages, stages=remaining)
        for remaining in [(RSI, MACD, BANDS), (MACD, BANDS)]
    },
}


def _run_stages(run: Run, stages: tuple[Stage, ...]) -> None:
    for index, stage in enumerate(stages):
        if run.single_pass and (runner := _SINGLE_PASS_RUNNERS.get(stages[index:])):
            try:
                with shuffles_sized_for(run.prices):
                    runner(run)
                return
            except Exception as error:
                if run.was_stopped_by(error):
                    raise
                logger.exception(
                    "the indicators of run %s failed together; trying them one by one",
                    run.run_id,
                )
        with suppress(StageFailedError):
            run_stage(run, stage)


def refresh(
    store: Store,
    now: datetime | None = None,
    run_id: str | None = None,
    symbols: DataFrame | None = None,
    stages: Sequence[Stage] = ALL_STAGES,
    single_pass: bool = True,
    is_stopping: Callable[[], bool] = lambda: False,
) -> str:
    """Run the quality checks on the stored prices, recompute their indicators and return the run ID.

    A failed stage is logged and the remaining stages still run. An error is raised only if Spark cancelled
    the job or ``is_stopping()`` is true. ``symbols`` restricts the indicators, but not the checks, to the
    values in its ``symbol`` column. With ``single_pass``, the indicator stages run together and fall back
    to sequential execution on failure. Disable it to time each stage separately.
    """
    run_id = run_id or new_run_id()
    logged_stages = (
        read_run_audit_log(store, run_id)
        .agg(F.collect_set("procedure_name"))
        .first()[0]
    )
    with staging(store.spark):
        target_symbols = (
            None
            if symbols is None
            else broadcast_if_small(symbols.select("symbol").distinct())
        )
        prices = store.prices.read()
        run = Run(
            store,
            prices,
            run_id,
            now or utc_now(),
            target_symbols,
            is_stopping,
            single_pass,
            prices_are_stored=True,
        )
        _run_stages(
            run, tuple(stage for stage in stages if stage.name not in logged_stages)
        )
    if audit.RUN_SUMMARY_STAGE not in logged_stages:
        store.audit_log.append_few(
            audit.build_run_summaries(read_run_audit_log(store, run_id))
        )
    return run_id


def read_run_audit_log(store: Store, run_id: str) -> DataFrame:
    """Read the audit rows for one run."""
    return store.audit_log.read(F.col("run_id") == run_id)


def has_succeeded(store: Store, run_id: str) -> bool:
    """Return whether the run completed with no failed indicator stages."""
    is_successful_summary = (F.col("procedure_name") == audit.RUN_SUMMARY_STAGE) & (
        F.col("status") == audit.SUCCESS
    )
    return not read_run_audit_log(store, run_id).filter(is_successful_summary).isEmpty()
