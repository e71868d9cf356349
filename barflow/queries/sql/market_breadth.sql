-- uses: trend_signal, day_averages, rsi_zones
SELECT date, asset_type, count(*) AS symbols,
       count(*) FILTER (trend_signal = 'bullish') AS bullish, count(*) FILTER (trend_signal = 'bearish') AS bearish,
       count(*) FILTER (close > sma_200) AS above_sma_200,
       count(*) FILTER (rsi_zone = 'overbought') AS overbought, count(*) FILTER (rsi_zone = 'oversold') AS oversold
FROM trend_signal JOIN day_averages USING (symbol, date) JOIN rsi_zones USING (symbol, date)
GROUP BY date, asset_type
