-- uses: symbol_universe
SELECT symbol, asset_type, last_date, coalesce(DATE '2025-07-01' - last_date, 365)::INT AS lookback_days,
       lookback_days > 0 AS needs_load
FROM symbol_universe LEFT JOIN (SELECT symbol, max(date) AS last_date FROM raw_prices GROUP BY symbol) USING (symbol)
