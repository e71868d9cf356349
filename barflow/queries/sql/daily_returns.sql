-- uses: sound_bars
SELECT symbol, date, asset_type, close, lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close,
       close / lag(close) OVER w - 1 AS daily_return
FROM sound_bars
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY previous_date IS NOT NULL
