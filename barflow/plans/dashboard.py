"""Dashboard queries served from a store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.dates import to_utc_date, utc_now
from barflow.operators import serving
from barflow.operators.bars import get_last_dates
from barflow.operators.serving import DEFAULT_DAYS, get_range_start
from barflow.operators.skew import broadcast_if_small, lookup_join
from barflow.operators.universe import symbol_universe
from barflow.operators.watchlists import get_watchlists
from barflow.sources import views
from barflow.sources.schemas import BAR_KEY
from barflow.sources.store import CORE_TABLES, Store
from barflow.sources.tables import Table


class Dashboard:
    """Read-only queries on ``store`` as of a date (default: today). Each query scans only the partitions it needs."""

    def __init__(
        self,
        store: Store,
        as_of: date | None = None,
        symbol_lists: DataFrame | None = None,
    ):
        if not store.exists():
            raise FileNotFoundError(f"there is no store at {store.root}")
        self.store = store
        self.symbol_lists = symbol_lists
        self.as_of = as_of or to_utc_date(utc_now())

    def symbols(self) -> DataFrame:
        """Return the symbols configured in ``symbol_lists``, or the stored symbols if none are configured."""
        if self.symbol_lists is None:
            return serving.list_symbols(self.store.prices.read())
        return serving.list_selectable_symbols(
            symbol_universe(self.symbol_lists), self.store.prices.read()
        )

    def watchlist(self, uid: str) -> DataFrame:
        """Return a single row with the user's watchlist, which is empty if they have none."""
        user = self.store.spark.range(1, numPartitions=1).select(
            F.lit(uid).alias("uid")
        )
        return get_watchlists(self.store.watchlists.read_part(uid), user)

    def _part(
        self, table: Table, symbol: str | None, days: int | None = None
    ) -> DataFrame:
        return table.read_part(
            symbol and symbol.upper(),
            None if days is None else get_range_start(self.as_of, days),
        )

    def prices(self, symbol: str | None = None, days: int = DEFAULT_DAYS) -> DataFrame:
        """Return recent bars."""
        return serving.get_price_history(
            self._part(self.store.prices, symbol, days), self.as_of, symbol, days
        )

    def indicators(
        self, symbol: str | None = None, days: int = DEFAULT_DAYS
    ) -> DataFrame:
        """Return recent indicator rows."""
        return serving.indicator_history(
            self._part(self.store.indicators, symbol, days), self.as_of, symbol, days
        )

    def chart(self, symbol: str | None = None, days: int = DEFAULT_DAYS) -> DataFrame:
        """Return recent bars with their indicators."""
        tables = [
            self._part(table, symbol, days)
            for table in (self.store.prices, self.store.indicators)
        ]
        return serving.chart_series(*tables, self.as_of, symbol, days)

    def latest(self, symbol: str | None = None) -> DataFrame:
        """Return the latest indicators and trend for all symbols, or a single row for ``symbol``.

        A key-only scan finds the latest dates. Only their quarter partitions are then read, and other rows are
        filtered out at the scan. If there are too many symbols to broadcast, older dates are still dropped before the shuffle.
        """
        latest_keys = broadcast_if_small(
            get_last_dates(self._part(self.store.indicators, symbol)).toDF(*BAR_KEY)
        )
        tables = self.store.indicators, self.store.prices
        if symbol is not None:
            return serving.latest_for_symbol(
                *[table.read_matching(latest_keys) for table in tables], symbol
            )
        candidates = [
            serving.filter_latest_bar_candidates(
                table.read_around(latest_keys), latest_keys
            )
            for table in tables
        ]
        return serving.latest_indicators(
            *[
                lookup_join(rows, latest_keys, BAR_KEY, "left_semi")
                for rows in candidates
            ]
        )

    def inventory(self) -> DataFrame:
        """Return the row counts and last price date of each symbol, for verifying a load."""
        row_count = F.count("*")
        prices, indicators, findings = (
            table.read().groupBy("symbol")
            for table in (self.store.prices, self.store.indicators, self.store.findings)
        )
        return (
            prices.agg(row_count.alias("price_rows"), F.max("date").alias("last_date"))
            .join(
                indicators.agg(
                    row_count.alias("indicator_rows"),
                    F.count("rsi_14").alias("rsi_rows"),
                ),
                "symbol",
                "left",
            )
            .join(findings.agg(row_count.alias("finding_rows")), "symbol", "left")
            .fillna(0)
        )

    def register_views(self) -> None:
        """Register the core tables and the latest indicators as SQL views.

        The views refresh after every write by this application. Call this again after another application writes.
        """
        indicators = self.store.indicators
        prices = self.store.prices
        for table in map(self.store.table, CORE_TABLES):
            views.register_auto_refresh_view(table.spec.name, [table.path], table.read)

        def build_latest_view() -> DataFrame:
            daily_indicators = indicators.read()
            return serving.latest_indicators(
                daily_indicators,
                serving.filter_latest_bar_candidates(prices.read(), daily_indicators),
            )

        views.register_auto_refresh_view(
            serving.LATEST_VIEW, [indicators.path, prices.path], build_latest_view
        )
