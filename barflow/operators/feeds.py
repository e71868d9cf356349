"""Parsing of raw stock and crypto feeds into a single batch of bars.

Both parsers return the same schema: the stored bar columns, lineage columns (``fetch_id``, ``arrival``,
``point_no``), and a ``problem`` column that is null for valid rows. Malformed input never raises.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.dates import SECONDS_PER_DAY, timestamp_lit, parse_date
from barflow.functions.json_values import as_number, parse_object
from barflow.functions.rounding import (
    PRICE_PLACES,
    VOLUME_PLACES,
    nan_to_null,
    round_half_even,
)
from barflow.functions.text import normalize_symbol
from barflow.operators.bars import compact_prices
from barflow.operators.merge import dedupe_keep_last
from barflow.operators.skew import lookup_join
from barflow.session import materialize
from barflow.sources.schemas import BAR_KEY, BAR_VALUES, CRYPTO, OHLC, PRICES, STOCK

FETCH_KEY = ["asset_type", "fetch_id"]

_MIN_HTTP_ERROR_STATUS = 400
# Epoch milliseconds at the start of the year 1 and at the end of the year 9999.
_VALID_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_stock_feed(history: DataFrame, now: datetime) -> DataFrame:
    """Parse each stock feed row into a bar. Dates are exchange-local and are never converted to UTC."""
    bars = history.select(
        "fetch_id",
        "arrival",
        F.lit(0).alias("point_no"),
        normalize_symbol("symbol").alias("symbol"),
        F.lit(STOCK).alias("asset_type"),
        parse_date(F.substring("date", 1, len("yyyy-MM-dd"))).alias("date"),
        *[
            round_half_even(nan_to_null(name), PRICE_PLACES).alias(name)
            for name in OHLC
        ],
        nan_to_null("volume").alias("volume"),
        timestamp_lit(now).alias("ingested_at"),
    )
    return bars.withColumn(
        "problem",
        F.when(F.col("symbol").isNull(), "a row has no symbol").when(
            F.col("date").isNull(), "a row has no real date"
        ),
    )


def _parse_chart_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each response into arrays of price and volume pairs, setting ``problem`` if it is invalid."""
    chart = F.col("chart")
    status = F.col("http_status")

    def parse_pairs(name: str) -> Column:
        return F.when(chart[name].isNull(), F.array()).otherwise(
            chart[name].try_cast("array<array<variant>>")
        )

    def is_malformed(name: str) -> Column:
        return F.col(name).isNull() | F.exists(
            name, lambda pair: ~F.array_size(pair).eqNullSafe(2)
        )

    error = (
        F.when(F.col("symbol").isNull(), "the coin id is blank")
        .when(status.isNull(), "no answer came")
        .when(
            status >= _MIN_HTTP_ERROR_STATUS, F.format_string("HTTP status %d", status)
        )
        .when(chart.isNull(), "the body is not a JSON object")
        .when(is_malformed("prices"), "prices is not a list of pairs")
        .when(is_malformed("total_volumes"), "total_volumes is not a list of pairs")
    )
    return (
        payloads.withColumn(
            "chart", parse_object(F.col("payload"), ["prices", "total_volumes"])
        )
        .withColumns(
            {
                "symbol": normalize_symbol("coin_id"),
                "prices": parse_pairs("prices"),
                "total_volumes": parse_pairs("total_volumes"),
            }
        )
        .select(
            "payload_id", "symbol", "prices", "total_volumes", error.alias("problem")
        )
    )


def parse_crypto_feed(payloads: DataFrame, now: datetime) -> DataFrame:
    """Parse each crypto price point into a bar with equal OHLC prices. An unparseable response yields one row.

    Each point takes the last volume with the same millisecond timestamp, or 0 if there is none. A ``problem``
    is propagated to all rows of its response. Each window partition covers at most one response, so it is no
    larger than an input row.
    """
    point_no = F.col("point_no")
    millis = F.col("millis")
    value = F.col("value")
    error = F.col("problem")
    entries = (
        _parse_chart_payloads(payloads)
        .select(
            "payload_id",
            "symbol",
            "problem",
            F.array_size("total_volumes").alias("volumes"),
            F.posexplode_outer(
                F.when(error.isNull(), F.concat("total_volumes", "prices"))
            ).alias("place", "pair"),
        )
        .select(
            "payload_id",
            "symbol",
            "problem",
            (F.col("place") - F.col("volumes")).alias("point_no"),
            as_number(F.get("pair", 0)).alias("millis"),
            as_number(F.get("pair", 1)).alias("value"),
        )
        .repartition("payload_id")
    )

    # Volumes come first in the concatenated array, so their point numbers are negative.
    timestamp_window = Window.partitionBy("payload_id", "millis")
    last_volume = F.max(F.when(point_no < 0, F.struct(point_no, value))).over(
        timestamp_window
    )
    volume = F.when(F.col("last_volume").isNull(), 0.0).otherwise(
        F.col("last_volume.value")
    )
    point_error = (
        F.when(error.isNotNull(), error)
        .when(
            millis.isNull() | ~millis.between(*_VALID_EPOCH_MILLIS_RANGE),
            "a point has no real time",
        )
        .when(value.isNull(), "a price is not a number")
        .when(volume.isNull(), "a volume is not a number")
    )
    points = entries.withColumn("last_volume", last_volume).filter(
        (point_no >= 0) | error.isNotNull()
    )
    return points.select(
        F.col("payload_id").alias("fetch_id"),
        F.col("payload_id").alias("arrival"),
        "point_no",
        "symbol",
        F.lit(CRYPTO).alias("asset_type"),
        F.date_from_unix_date(
            F.floor(millis / (SECONDS_PER_DAY * 1000)).try_cast("int")
        ).alias("date"),
        *map(round_half_even(value, PRICE_PLACES).alias, OHLC),
        round_half_even(volume, VOLUME_PLACES).alias("volume"),
        timestamp_lit(now).alias("ingested_at"),
        F.min(point_error).over(Window.partitionBy("payload_id")).alias("problem"),
    )


def extract_stock_bars(history: DataFrame, now: datetime) -> DataFrame:
    """Return the valid stock feed rows as bars, with their ``arrival`` and ``fetch_id``."""
    return (
        parse_stock_feed(history, now)
        .dropna(subset=BAR_KEY)
        .select("arrival", "fetch_id", *PRICES.names)
    )


def extract_crypto_bars(payloads: DataFrame, now: datetime) -> DataFrame:
    """Return the price points of all valid crypto responses as bars, with their ``payload_id`` and ``point_no``."""
    bars = parse_crypto_feed(payloads, now).filter(F.col("problem").isNull())
    return bars.select(F.col("fetch_id").alias("payload_id"), "point_no", *PRICES.names)


def split_failed_fetches(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the bars from error-free fetches, and one row with a ``reason`` for each failed fetch."""
    failed_fetches = (
        parsed.groupBy(*FETCH_KEY)
        .agg(F.min("symbol").alias("symbol"), F.min("problem").alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    failed_keys = (
        parsed.filter(F.col("problem").isNotNull()).select(*FETCH_KEY).distinct()
    )
    return (
        lookup_join(parsed.drop("problem"), failed_keys, FETCH_KEY, "left_anti"),
        failed_fetches,
    )


def parse_and_split_feeds(
    history: DataFrame, payloads: DataFrame, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Parse both feeds once and split them into valid bars and failed fetches."""
    parsed = parse_stock_feed(history, now).unionByName(
        parse_crypto_feed(payloads, now)
    )
    return split_failed_fetches(materialize(parsed))


def deduplicate_bars_by_arrival(bars: DataFrame) -> DataFrame:
    """Keep the last bar to arrive per symbol and day, ordering all crypto bars after all stock bars.

    ``version`` is the retained bar's sort key and ``copies`` is the number of bars before deduplication.
    """
    version = F.array(
        (F.col("asset_type") == CRYPTO).cast("long"),
        "arrival",
        F.col("point_no").cast("long"),
    )
    return dedupe_keep_last(
        bars.select(*PRICES.names, version.alias("version")), BAR_KEY, ["version"]
    )


def classify_bar_changes(batch: DataFrame, prices: DataFrame) -> DataFrame:
    """Classify each bar in ``batch`` as ``new``, ``changed`` or ``same`` against ``prices``, listing changed fields."""
    stored = F.col("stored")
    changed_fields = F.concat_ws(
        ",",
        *[
            F.when(stored.isNotNull() & ~stored[name].eqNullSafe(F.col(name)), name)
            for name in BAR_VALUES
        ],
    )
    stored_bars = compact_prices(prices).select(
        *BAR_KEY, F.struct(*BAR_VALUES).alias("stored")
    )
    return batch.join(stored_bars, BAR_KEY, "left").select(
        *BAR_KEY,
        F.when(stored.isNull(), "new")
        .when(changed_fields != "", "changed")
        .otherwise("same")
        .alias("revision"),
        changed_fields.alias("changed_fields"),
        stored["close"].alias("old_close"),
        F.col("close").alias("new_close"),
    )
