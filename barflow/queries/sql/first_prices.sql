-- uses: feed_bars, symbol_universe
SELECT symbol, asset_type, date, open, high, low, close, volume, ingested_at
FROM feed_bars JOIN symbol_universe USING (symbol, asset_type)
WHERE date >= DATE '2025-07-01' - 365
QUALIFY turn = max(turn) OVER (PARTITION BY symbol, date)
