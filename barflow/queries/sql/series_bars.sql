-- uses: feed_bars
SELECT symbol, asset_type, date, open, high, low, close, volume, ingested_at
FROM feed_bars QUALIFY turn = max(turn) OVER (PARTITION BY symbol, asset_type, date)
