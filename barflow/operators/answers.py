"""Summarize the service's response to each read request in a request log.

Requests are never joined to the individual rows of their responses. Each distinct query is evaluated once, and its
summary is joined back to the matching requests.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.rounding import nan_to_null
from barflow.operators.requests import HISTORY_ROUTES
from barflow.operators.skew import lookup_join, with_group_row_number
from barflow.operators.watchlists import ADD
from barflow.session import materialize


def _query_key(route: Column | str, symbol: Column | str, days: Column | str) -> Column:
    """Build a join key from a route and its arguments. Using a struct makes the join null-safe."""
    return (
        F.struct(route, symbol, days)
        .cast("struct<route: string, symbol: string, days: int>")
        .alias("question")
    )


def _build_history_responses(
    reads: DataFrame, prices: DataFrame, indicators: DataFrame, as_of: date
) -> DataFrame:
    """Summarize the response to each distinct history query.

    Queries are unioned with their symbol's daily rows at their start date, so a running aggregate in descending date
    order covers the requested range.
    """
    queries = (
        reads.filter(F.col("route").isin(*HISTORY_ROUTES))
        .select("route", "symbol", "days")
        .distinct()
    )
    daily_prices = prices.groupBy(F.lit("prices").alias("route"), "symbol", "date").agg(
        F.count("*").alias("items"), F.max(nan_to_null("close")).alias("last_close")
    )
    daily_indicators = indicators.select(
        F.lit("indicators").alias("route"),
        "symbol",
        "date",
        F.lit(1).alias("items"),
        F.col("rsi_14").alias("last_rsi"),
    )
    history_window = Window.partitionBy("route", "symbol").orderBy(F.desc("date"))
    daily_values = F.when(
        F.isnotnull("items"),
        F.struct(F.col("date").alias("last_date"), "last_close", "last_rsi"),
    )
    return (
        queries.withColumn("date", F.date_sub(F.lit(as_of), "days"))
        .unionByName(daily_prices, allowMissingColumns=True)
        .unionByName(daily_indicators, allowMissingColumns=True)
        .withColumns(
            {
                "items": F.sum("items").over(history_window),
                "newest": F.max(daily_values).over(history_window),
            }
        )
        .filter(F.isnotnull("days"))
        .select(_query_key("route", "symbol", "days"), "items", "newest.*")
    )


def get_watchlists_at_read(
    reads: DataFrame, watchlists: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the point-in-time ``watchlist`` for each read (uid, seq), after all ``edits`` with a lower ``seq``.

    Reads of an empty watchlist are omitted. Each user's reads are numbered, and an entry is visible to a contiguous
    range of them, from its add to the next remove. This avoids replaying the edits for every read and keeps the cost
    proportional to the output size.
    """
    is_read = F.isnull("edit_type")
    position = F.col("position")
    edits = edits.select("uid", "seq", "edit_type", "symbol")
    events = edits.unionByName(reads.select("uid", "seq"), allowMissingColumns=True)
    # For a read, the read number is its row number among the user's reads. For an edit, it is the count of preceding
    # reads: its row number among all of the user's events minus its row number among their edits.
    scoped_events = events.withColumn(
        "among",
        F.explode(F.array(F.lit("all"), F.when(is_read, "reads").otherwise("edits"))),
    )
    row_numbers = {
        scope: F.max(F.when(F.col("among") == scope, position))
        for scope in ("all", "reads", "edits")
    }
    read_number = F.coalesce(
        row_numbers["reads"], row_numbers["all"] - row_numbers["edits"]
    ).alias("read")
    events = materialize(
        with_group_row_number(scoped_events, ["uid", "among"], ["seq"])
        .groupBy(*events.columns)
        .agg(read_number)
    )

    stored_entries = watchlists.select(
        "uid", F.posexplode("symbols").alias("index", "symbol")
    )
    entry_window = Window.partitionBy("uid", "symbol").orderBy("seq")
    is_add = F.col("edit_type") == ADD
    stored_keys = stored_entries.select(
        "uid", "symbol", F.lit(True).alias("is_stored")
    ).distinct()
    state_changes = (
        lookup_join(events.filter(~is_read), stored_keys, ["uid", "symbol"], "left")
        .withColumn(
            "was_listed",
            F.coalesce(F.lag(is_add).over(entry_window), "is_stored", F.lit(False)),
        )
        .filter(is_add != F.col("was_listed"))
    )
    added_entries = state_changes.withColumn(
        "until", F.lead("read").over(entry_window)
    ).filter(is_add)
    first_removals = (
        events.filter(~is_add)
        .groupBy("uid", "symbol")
        .agg(F.min("read").alias("until"))
    )
    intervals = stored_entries.join(
        first_removals, ["uid", "symbol"], "left"
    ).unionByName(added_entries, allowMissingColumns=True)

    first_read = F.coalesce("read", F.lit(0)) + 1
    last_read = F.coalesce("until", "reads")
    read_range = F.when(first_read <= last_read, F.sequence(first_read, last_read))
    return (
        lookup_join(
            intervals, reads.groupBy("uid").agg(F.count("*").alias("reads")), ["uid"]
        )
        .select("uid", "seq", "index", "symbol", F.explode(read_range).alias("read"))
        .groupBy("uid", "read")
        .agg(
            F.sort_array(F.collect_list(F.struct("seq", "index", "symbol")))[
                "symbol"
            ].alias("watchlist")
        )
        .join(events.filter(is_read), ["uid", "read"])
        .select("uid", "seq", "watchlist")
    )


def build_market_responses(
    reads: DataFrame,
    available_symbols: DataFrame,
    prices: DataFrame,
    indicators: DataFrame,
    latest: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the response's row count (``items``) and most recent values for each symbols, history or latest read."""
    null = F.lit(None)
    symbols_response = available_symbols.agg(
        _query_key(F.lit("symbols"), null, null), F.count("*").alias("items")
    )
    latest_responses = latest.select(
        _query_key(F.lit("latest"), "symbol", null),
        F.lit(1),
        "date",
        nan_to_null("latest_close"),
        "rsi_14",
    )
    responses = _build_history_responses(reads, prices, indicators, as_of).union(
        latest_responses
    )
    responses = responses.unionByName(symbols_response, allowMissingColumns=True)
    keyed_reads = reads.select(
        "request_id", "route", _query_key("route", "symbol", "days")
    )
    return (
        lookup_join(keyed_reads, responses, ["question"], "left")
        .drop("question")
        .fillna({"items": 0})
    )


def build_watchlist_responses(
    reads: DataFrame, watchlists: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the watchlist and its size (``items``) for each watchlist read, after applying earlier ``edits``."""
    sequenced_reads = reads.withColumn("seq", F.struct("ts", "request_id"))
    watchlist = F.coalesce("watchlist", F.array())
    return sequenced_reads.join(
        get_watchlists_at_read(sequenced_reads, watchlists, edits),
        ["uid", "seq"],
        "left",
    ).select(
        "request_id",
        "route",
        F.size(watchlist).cast("long").alias("items"),
        watchlist.alias("watchlist"),
    )
