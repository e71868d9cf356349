-- uses: feed_bars
SELECT symbol, asset_type, date, open, high, low, close, volume, count(*) OVER bar AS copies
FROM feed_bars
WINDOW bar AS (PARTITION BY symbol, date)
QUALIFY turn = max(turn) OVER bar
