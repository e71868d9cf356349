"""Schema enforcement, deduplication and upserts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barflow.operators.skew import lookup_join, repartition_by_input_size
from barflow.sources.folders import count_input_shards
from barflow.sources.schemas import BAR_KEY


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. A null in a non-nullable column fails the job."""

    def build_cast_expr(field: StructField) -> str:
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = (
                f"coalesce({expr}, raise_error('required column {field.name} is null'))"
            )
        return f"{expr} AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))


def dedupe_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key in ``order_by`` order; ``copies`` is the key's row count before deduplication."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.struct(*order_by, *other_cols)).alias("_last"),
            F.count("*").alias("copies"),
        )
        .select(
            *[
                name if name in keys else F.col("_last")[name].alias(name)
                for name in df.columns
            ],
            "copies",
        )
    )


def _assert_unique_source_key(source_count: Column) -> Column:
    """Return a predicate that keeps every row but fails the job if the source has a duplicate key."""
    return F.when(
        source_count > 1, F.raise_error("the source of an upsert repeats a key")
    ).otherwise(True)


def _union_for_grouping(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union ``dfs`` and partition the result for grouping by ``keys``. Inputs read by shard are not shuffled."""
    union_all = partial(
        reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
    )
    combined = union_all(dfs)
    if num_shards := count_input_shards(combined, keys[0]):
        # A union preserves its inputs' partitioning only if their key columns no longer have different table qualifiers.
        renamed = [
            df.repartition(num_shards, keys[0]).withColumnRenamed(keys[0], "_key")
            for df in dfs
        ]
        combined = union_all(renamed).withColumnRenamed("_key", keys[0])
    return repartition_by_input_size(combined, *keys)


def upsert_prices(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = BAR_KEY,
    preserve: Collection[str] = ("ingested_at",),
) -> DataFrame:
    """Upsert ``batch`` into ``target`` and return the result.

    Matched target rows take the batch's values, including nulls, except in the ``preserve`` columns.
    New keys are inserted with all their columns. Duplicate keys in the target are retained, but batch
    keys must be unique. A target read by shard is merged without being shuffled. Any other target is
    merged with joins that, unlike a full outer join, support skew splitting and broadcasting.
    """
    value_cols = [name for name in target.columns if name not in keys]
    new_row = F.col("_new")
    update_exprs = {
        name: F.when(new_row.isNull(), F.col(name)).otherwise(new_row[name])
        for name in value_cols
        if name not in preserve
    }
    if count_input_shards(target, keys[0]):
        key_window = Window.partitionBy(*keys)
        return (
            _union_for_grouping(
                [target, batch.select(*keys, F.struct(*value_cols).alias("_own"))], keys
            )
            .withColumns(
                {
                    "_new": F.first("_own", ignorenulls=True).over(key_window),
                    "_copies": F.count("_own").over(key_window),
                    "_rows": F.count("*").over(key_window),
                }
            )
            .filter(
                _assert_unique_source_key(F.col("_copies"))
                & F.expr("_own IS NULL OR _rows = _copies")
            )
            .withColumns(
                {name: F.coalesce(name, F.col("_own")[name]) for name in value_cols}
                | update_exprs
            )
            .select(*target.columns)
        )

    changes = (
        batch.groupBy(*keys)
        .agg(
            F.first(F.struct(*value_cols)).alias("_new"), F.count("*").alias("_copies")
        )
        .filter(_assert_unique_source_key(F.col("_copies")))
        .drop("_copies")
    )
    updated = lookup_join(target, changes, keys, "left").withColumns(update_exprs)
    matched_keys = lookup_join(
        target.select(*keys), changes, keys, "left_semi"
    ).distinct()
    inserted = changes.join(matched_keys, list(keys), "left_anti").select(
        *keys, "_new.*"
    )
    return updated.select(*target.columns).unionByName(inserted)


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    keep_if_null: Collection[str] = (),
) -> DataFrame:
    """Upsert the columns of ``source`` into ``target``, which has one row per key, and return the result.

    Matched rows are updated only in the source's columns. New keys are inserted with nulls in the other
    columns, and nothing is deleted. Source nulls overwrite existing values, except in the ``keep_if_null``
    columns. Source keys must be unique. Each input is read once.
    """
    return upsert_all_columns(target, [source], keys, keep_if_null)


def upsert_all_columns(
    target: DataFrame,
    sources: Sequence[DataFrame],
    keys: Sequence[str],
    keep_if_null: Collection[str] = (),
) -> DataFrame:
    """Apply the equivalent of :func:`upsert_columns` for each of ``sources`` in order, in a single aggregation."""
    inputs = dict(enumerate([target, *sources]))
    input_index = F.col("_turn")

    def merge_column(name: str) -> Column:
        has_column = input_index.isin(
            [i for i, df in inputs.items() if name in df.columns]
        )
        return F.max_by(
            name,
            F.when(
                F.col(name).isNotNull() if name in keep_if_null else has_column,
                input_index,
            ),
        )

    max_source_count = F.array_max(
        F.array(*[F.count_if(input_index == i) for i in inputs if i])
    )
    return (
        _union_for_grouping(
            [df.withColumn("_turn", F.lit(i)) for i, df in inputs.items()], keys
        )
        .groupBy(*keys)
        .agg(
            max_source_count.alias("_copies"),
            *[
                merge_column(name).alias(name)
                for name in target.columns
                if name not in keys
            ],
        )
        .filter(_assert_unique_source_key(F.col("_copies")))
        .select(*target.columns)
    )


def replace_groups(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """For each ``key`` value in ``source``, replace all matching rows of ``target`` with the source's rows."""
    return lookup_join(
        target, source.select(key).distinct(), [key], "left_anti"
    ).unionByName(source)
