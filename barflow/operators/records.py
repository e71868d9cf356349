"""Staged backfills and corrections: JSON records validated against the price table's schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barflow.functions.dates import parse_date, parse_instant
from barflow.functions.json_values import as_number, as_string, is_missing, parse_object
from barflow.operators.merge import dedupe_keep_last
from barflow.operators.skew import lookup_join
from barflow.sources.schemas import (
    BAR_KEY,
    BAR_VALUES,
    DATE,
    DOUBLE,
    PRICES,
    STRING,
    TIMESTAMP,
)

# JSON value parser for each column type. Each returns null if the value cannot be converted.
_PARSERS_BY_TYPE = {
    STRING: as_string,
    DOUBLE: as_number,
    DATE: lambda value: parse_date(as_string(value)),
    TIMESTAMP: lambda value: parse_instant(as_string(value)),
}


def validate_records(records: DataFrame, schema: StructType = PRICES) -> DataFrame:
    """Deduplicate and validate records, returning each with a ``valid`` flag, its typed values and its raw text.

    A record is valid if it is a single JSON object, has no fields outside ``schema``, has every required
    field, and each value matches its column type. Otherwise its values are null and ``reason`` holds the error.
    """
    fields = F.col("_fields")

    def validate_field(field: StructField) -> Column:
        return F.when(
            is_missing(fields[field.name]),
            None if field.nullable else f"{field.name} is missing",
        ).when(
            F.col(field.name).isNull(),
            f"{field.name} is not a {field.dataType.simpleString()}",
        )

    unknown_fields = F.array_except(F.json_object_keys("record"), F.lit(schema.names))
    reason = F.coalesce(
        F.when(fields.isNull(), "not a JSON object"),
        F.concat(F.lit("unknown field "), F.get(unknown_fields, 0)),
        *map(validate_field, schema),
    )
    is_valid = F.col("reason").isNull()
    return (
        records.dropDuplicates(["record_id"])
        .withColumn("_fields", parse_object(F.col("record"), schema.names))
        .withColumns(
            {
                field.name: _PARSERS_BY_TYPE[field.dataType](fields[field.name])
                for field in schema
            }
        )
        .withColumn("reason", reason)
        .select(
            "record_id",
            "batch_id",
            is_valid.alias("valid"),
            *[F.when(is_valid, F.col(name)).alias(name) for name in schema.names],
            "reason",
            "record",
        )
    )


def get_latest_valid_records(validated: DataFrame) -> DataFrame:
    """Return the most recently staged valid record for each symbol and date, identified by ``version``."""
    bars = validated.filter("valid").select(
        *PRICES.names, F.array("record_id").alias("version")
    )
    return dedupe_keep_last(bars, BAR_KEY, ["version"])


def compute_batch_statuses(validated: DataFrame) -> DataFrame:
    """Return each batch's record counts and status: ``refused`` if any record is invalid, otherwise ``merged``."""
    counts = validated.groupBy("batch_id").agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("valid")).alias("invalid_records"),
    )
    status = F.when(F.col("invalid_records") == 0, "merged").otherwise("refused")
    return counts.select(
        "batch_id", status.alias("status"), "records", "invalid_records"
    )


def split_rejected_batches(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into those from fully valid batches and the rejected rest, each with a ``reason``."""
    invalid_batch_ids = validated.filter(~F.col("valid")).select("batch_id").distinct()
    rejected = lookup_join(validated, invalid_batch_ids, ["batch_id"], "left_semi")
    return (
        lookup_join(validated, invalid_batch_ids, ["batch_id"], "left_anti"),
        rejected.fillna({"reason": "another record of the batch is invalid"}),
    )


def collapse_batches(accepted: DataFrame) -> DataFrame:
    """Collapse batches into one bar per symbol and date, equivalent to upserting them in order.

    Values come from the last batch containing the key. ``ingested_at`` and ``batch_id`` come from the
    first, which is the batch that would have inserted the row.
    """
    latest_values = F.max_by(F.struct(*BAR_VALUES), F.struct("batch_id", "record_id"))
    insert_metadata = F.min_by(
        F.struct("ingested_at", "batch_id"),
        F.struct("batch_id", F.bitwise_not("record_id")),
    )
    collapsed = accepted.groupBy(*BAR_KEY).agg(
        latest_values.alias("last"), insert_metadata.alias("first")
    )
    return collapsed.select(*BAR_KEY, "last.*", "first.*")


def build_batch_report(validated: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each batch's status and how many keys it inserts and updates in ``prices`` when applied in order."""
    accepted, _ = split_rejected_batches(validated)
    key_counts = accepted.groupBy("batch_id").agg(
        F.count_distinct(*BAR_KEY).alias("keys")
    )
    new_keys = collapse_batches(accepted).join(
        prices.select(*BAR_KEY).distinct(), BAR_KEY, "left_anti"
    )
    insert_counts = new_keys.groupBy("batch_id").agg(F.count("*").alias("inserted"))
    return (
        compute_batch_statuses(validated)
        .join(key_counts, "batch_id", "left")
        .join(insert_counts, "batch_id", "left")
        .fillna(0, ["keys", "inserted"])
        .withColumn("updated", F.col("keys") - F.col("inserted"))
        .drop("keys")
    )
