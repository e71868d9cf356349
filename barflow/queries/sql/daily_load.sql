-- uses: feed_bars, ingest_lookback
WITH winners AS (
    SELECT symbol, asset_type, date, open, high, low, close, volume, ingested_at
    FROM feed_bars JOIN ingest_lookback USING (symbol, asset_type)
    WHERE needs_load AND date >= DATE '2025-07-01' - lookback_days
    QUALIFY turn = max(turn) OVER (PARTITION BY symbol, date)
)
SELECT * FROM raw_prices ANTI JOIN winners USING (symbol, date)
UNION ALL SELECT w.* REPLACE (p.ingested_at AS ingested_at) FROM winners w JOIN raw_prices p USING (symbol, date)
UNION ALL SELECT * FROM winners ANTI JOIN raw_prices USING (symbol, date)
