"""Streams for rate limiting and traffic monitoring of incoming requests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators.admission import REQUEST_LIMIT, uses_quota
from barflow.operators.requests import deduplicate_requests, with_client_key
from barflow.operators.throttle import RateLimit, find_rejected_ids, with_admission_flag
from barflow.operators.traffic import extract_route_visits, traffic_by_minute
from barflow.session import materialize
from barflow.sources.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, schema
from barflow.sources.store import Store
from barflow.sources.tables import TableSpec, partition_by_day
from barflow.streaming import journals
from barflow.streaming.micro_batches import MICRO_BATCH_COLUMN, MicroBatch, start

_DECISION_SCHEMA = schema(
    request_id=LONG,
    client_key=STRING,
    ts=TIMESTAMP,
    admitted=BOOLEAN,
    uses_quota=BOOLEAN,
)
_VISIT_SCHEMA = schema(
    minute_start=TIMESTAMP, route=STRING, client_key=STRING, request_id=LONG
)
_TRAFFIC_SCHEMA = schema(
    minute_start=TIMESTAMP, route=STRING, requests=LONG, client_count=LONG
)

DECISIONS = journals.make_journal_spec("throttle_decisions", _DECISION_SCHEMA, "ts")
VISITS = journals.make_journal_spec("route_visits", _VISIT_SCHEMA, "minute_start")
TRAFFIC = TableSpec(
    "traffic",
    _TRAFFIC_SCHEMA,
    [partition_by_day("minute_start")],
    ["minute_start", "route"],
)


def throttle_stream(
    store: Store,
    log: DataFrame,
    rate: RateLimit = REQUEST_LIMIT,
    interval: str | None = None,
) -> StreamingQuery:
    """Admit or reject each request exactly once and append the decision to a table.

    A batch reads only the decisions for its own time ranges plus the lookback window, so its cost does not
    grow with the stream's age. Batches in event-time order produce exactly the same decisions as the
    batch job. A late request is evaluated against the admissions before it, and decisions are never revised.
    """
    lookback_minutes = math.ceil(rate.window_seconds / 60)

    def process_batch(batch: MicroBatch) -> None:
        decisions_table = store.table(DECISIONS)
        time_ranges = journals.compute_time_ranges(batch.rows, "ts")
        lookback_ranges = [
            (first - lookback_minutes, last) for first, last in time_ranges
        ]
        prior_decisions_df = journals.read_journal(
            decisions_table, lookback_ranges
        ).filter(F.col(MICRO_BATCH_COLUMN) < batch.number)

        incoming_df = with_client_key(batch.rows).select(
            "request_id", "client_key", "ts", uses_quota().alias("uses_quota")
        )
        new_df = materialize(
            deduplicate_requests(incoming_df).join(
                prior_decisions_df, "request_id", "left_anti"
            )
        )
        quota_requests_df = new_df.unionByName(
            prior_decisions_df.filter("admitted").select(*new_df.columns)
        ).filter("uses_quota")
        rejected_df = find_rejected_ids(
            quota_requests_df, rate, "client_key", "ts", "request_id"
        )
        journals.write_journal(
            decisions_table,
            batch.stamp(with_admission_flag(new_df, rejected_df)),
            time_ranges,
        )

    return start(store, "throttle", log, process_batch, interval)


def traffic_stream(
    store: Store, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact request and client counts per minute and route, recomputing the minutes each batch affects."""

    def process_batch(batch: MicroBatch) -> None:
        visits_table = store.table(VISITS)
        time_ranges = journals.compute_time_ranges(batch.rows, "ts")
        journals.write_journal(
            visits_table, batch.stamp(extract_route_visits(batch.rows)), time_ranges
        )
        store.table(TRAFFIC).upsert(
            traffic_by_minute(journals.read_journal(visits_table, time_ranges))
        )

    return start(store, "traffic", log, process_batch, interval)
