"""A stream that keeps the watchlists up to date.

A late edit can undo or reorder later ones, so each affected watchlist is rebuilt from a *baseline*: the list as the
stream first read it. If another job modifies the list, the modified list becomes the new baseline, and the edits it
already reflects are used only to discard older edits for the same symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from barflow.operators.skew import broadcast_if_small, lookup_join
from barflow.operators.watchlists import (
    REMOVE,
    apply_edits,
    clean_edits,
    get_watchlists,
)
from barflow.session import materialize
from barflow.sources.schemas import LONG, STRING, schema
from barflow.sources.store import Store
from barflow.sources.tables import TableSpec
from barflow.streaming.micro_batches import (
    MICRO_BATCH_COLUMN,
    MicroBatch,
    add_batch_id_field,
    start,
)

_ENTRY_KEY = ["uid", "symbol"]
_SYMBOL_LIST_TYPE = ArrayType(STRING)
_EDIT_SCHEMA = schema(uid=STRING, symbol=STRING, seq=LONG, edit_type=STRING)
# The baseline, the batch that set it, and the lists that the user's latest batch read from and wrote to the store.
_BASELINE_SCHEMA = schema(
    uid=STRING,
    symbols=_SYMBOL_LIST_TYPE,
    since_batch=LONG,
    found=_SYMBOL_LIST_TYPE,
    written=_SYMBOL_LIST_TYPE,
)

RECEIVED_EDITS = TableSpec(
    "received_edits", add_batch_id_field(_EDIT_SCHEMA), [], _ENTRY_KEY, bucketed=True
)
BASELINE_WATCHLISTS = TableSpec(
    "starting_watchlists",
    add_batch_id_field(_BASELINE_SCHEMA),
    [],
    ["uid"],
    bucketed=True,
)


def _with_last_seq(edits_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add ``last_seq``, the maximum ``seq`` in ``reference_df`` for the same user and symbol."""
    return lookup_join(
        edits_df,
        reference_df.groupBy(*_ENTRY_KEY).agg(F.max("seq").alias("last_seq")),
        _ENTRY_KEY,
        "left",
    )


def _compact_edits(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Deduplicate edits, keeping the earliest batch ID, and drop those before the last remove per user and symbol."""
    edits_df = (
        stored.union(arrived)
        .groupBy(*_EDIT_SCHEMA.names)
        .agg(F.min(MICRO_BATCH_COLUMN).alias(MICRO_BATCH_COLUMN))
    )
    return _with_last_seq(
        edits_df, edits_df.filter(F.col("edit_type") == REMOVE)
    ).filter("last_seq IS NULL OR seq >= last_seq")


def _compute_baselines(
    current_df: DataFrame, prev_baselines_df: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Return the baseline for each watchlist in ``current_df``. A retried batch may not have written its lists yet."""
    stored_symbols = F.col("stored")
    is_baseline_valid = (stored_symbols == F.col("written")) | (
        (F.col(MICRO_BATCH_COLUMN) == batch.number) & (stored_symbols == F.col("found"))
    )
    return (
        current_df.toDF("uid", "stored")
        .join(prev_baselines_df, "uid", "left")
        .select(
            "uid",
            F.when(is_baseline_valid, F.col("symbols"))
            .otherwise(stored_symbols)
            .alias("symbols"),
            F.when(is_baseline_valid, F.col("since_batch"))
            .otherwise(batch.number)
            .alias("since_batch"),
            stored_symbols.alias("found"),
        )
    )


def watchlist_stream(
    store: Store, typed_edits: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply adds and removes to the stored watchlists in ``seq`` order, handling late and duplicate edits.

    Changes that other jobs make to a watchlist between batches are preserved.
    """

    def process_batch(batch: MicroBatch) -> None:
        edits_table = store.table(RECEIVED_EDITS)
        baselines_table = store.table(BASELINE_WATCHLISTS)
        incoming_df = materialize(batch.stamp(clean_edits(batch.rows)))
        edits_table.merge(incoming_df, _compact_edits)

        users_df = broadcast_if_small(incoming_df.select("uid").distinct())
        current_df = get_watchlists(store.watchlists.read_matching(users_df), users_df)
        baselines_df = materialize(
            _compute_baselines(
                current_df, baselines_table.read_matching(users_df), batch
            )
        )
        edits_df = edits_table.read_matching(users_df)
        applied_df = lookup_join(edits_df, baselines_df, ["uid"]).filter(
            F.col(MICRO_BATCH_COLUMN) < F.col("since_batch")
        )
        pending_df = _with_last_seq(edits_df, applied_df).filter(
            "last_seq IS NULL OR seq > last_seq"
        )

        updated_df = materialize(apply_edits(baselines_df, materialize(pending_df)))
        baselines_table.upsert(
            batch.stamp(baselines_df.join(updated_df.toDF("uid", "written"), "uid"))
        )
        store.watchlists.upsert(updated_df)

    return start(store, "watchlist", typed_edits, process_batch, interval)
