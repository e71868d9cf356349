-- uses: sound_bars, trend_signal, rsi_zones
WITH bars AS (
    SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS step FROM sound_bars
), observed AS (
    SELECT b.symbol, b.date, b.horizon, later.close / b.close - 1 AS gain
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM bars) b
    JOIN bars later ON later.symbol = b.symbol AND later.step = b.step + b.horizon
)
SELECT asset_type, trend_signal, coalesce(rsi_zone, 'none') AS rsi_zone, horizon, count(*) AS observations,
       avg((gain > 0)::INT) AS up_share, avg(gain) AS mean_return, median(gain) AS median_return
FROM observed JOIN trend_signal USING (symbol, date) JOIN rsi_zones USING (symbol, date)
GROUP BY ALL
