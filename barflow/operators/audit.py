"""Audit log and stage health metrics for refresh runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.dates import utc_day
from barflow.functions.ranks import nearest_rank_percentile
from barflow.operators.skew import with_group_row_number
from barflow.sources.schemas import AUDIT_LOG

# Procedure names logged for each stage and for the overall run.
QUALITY_STAGE = "sp_data_quality"
AVERAGES_STAGE = "sp_moving_averages"
RSI_STAGE = "sp_rsi"
MACD_STAGE = "sp_macd"
BANDS_STAGE = "sp_bollinger_bands"
RUN_SUMMARY_STAGE = "sp_run_all"

SUCCESS, ERROR = "success", "error"
_FAILED_STAGES_PREFIX = "Failed child procedures: "


def _duration_seconds() -> Column:
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return F.call_function("div", micros, F.lit(1000)) / 1000


def with_durations(outcomes: DataFrame) -> DataFrame:
    """Convert stage outcomes to audit log rows, with durations truncated to whole milliseconds."""
    return outcomes.withColumn("duration_seconds", _duration_seconds()).select(
        *AUDIT_LOG.names
    )


def build_run_summaries(outcomes: DataFrame) -> DataFrame:
    """Build one audit row per run, spanning all of its stages and listing the failed ones in chronological order.

    The data quality stage is informational, so its failure does not fail the run.
    """
    stage_name = F.col("procedure_name")
    failed_stages = F.col("failed")
    fails_run = (F.col("status") == ERROR) & (stage_name != QUALITY_STAGE)
    time_range_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
    ]
    failures = F.collect_list(
        F.when(F.col("failed_at").isNotNull(), F.struct("failed_at", stage_name))
    )
    runs = (
        outcomes.filter(F.col("run_id").isNotNull())
        .groupBy("run_id", stage_name)
        .agg(
            *time_range_aggs,
            F.min(F.when(fails_run, F.col("started_at"))).alias("failed_at"),
        )
        .groupBy("run_id")
        .agg(*time_range_aggs, F.sort_array(failures)["procedure_name"].alias("failed"))
    )
    has_failed = F.size(failed_stages) > 0
    return with_durations(
        runs.withColumns(
            {
                "procedure_name": F.lit(RUN_SUMMARY_STAGE),
                "rows_merged": F.lit(None).cast("long"),
                "status": F.when(has_failed, ERROR).otherwise(SUCCESS),
                "error_message": F.when(
                    has_failed,
                    F.concat(
                        F.lit(_FAILED_STAGES_PREFIX), F.array_join(failed_stages, ", ")
                    ),
                ),
            }
        )
    )


def audit_log(outcomes: DataFrame) -> DataFrame:
    """Build the audit log by deduplicating raw stage outcomes and appending a summary row per run."""
    return with_durations(outcomes.distinct()).unionByName(
        build_run_summaries(outcomes)
    )


def stage_health(outcomes: DataFrame) -> DataFrame:
    """Aggregate executions, errors, merged rows and exact percentiles of successful durations by stage and month."""
    group_columns = ["procedure_name", "month_start"]
    duration = F.col("seconds")
    executions = outcomes.distinct().select(
        "procedure_name",
        F.trunc(utc_day("started_at"), "month").alias("month_start"),
        "status",
        "rows_merged",
        F.when(F.col("status") == SUCCESS, _duration_seconds()).alias("seconds"),
    )
    ranked = with_group_row_number(
        executions.withColumn("is_timed", duration.isNotNull()),
        [*group_columns, "is_timed"],
        ["seconds"],
    )
    return ranked.groupBy(*group_columns).agg(
        F.count("*").alias("executions"),
        F.count_if(F.col("status") == ERROR).alias("errors"),
        F.coalesce(F.sum("rows_merged"), F.lit(0)).alias("rows_merged"),
        nearest_rank_percentile(duration, 50).alias("p50_seconds"),
        nearest_rank_percentile(duration, 95).alias("p95_seconds"),
        F.max(duration).alias("max_seconds"),
    )
