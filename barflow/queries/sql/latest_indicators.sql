-- uses: technical_indicators
SELECT symbol, date, asset_type, close AS latest_close, volume AS latest_volume,
       newest.* EXCLUDE (symbol, date, calculated_at),
       CASE WHEN if(isnan(close), NULL, close) > sma_20 AND sma_20 > sma_50 THEN 'bullish'
            WHEN close < sma_20 AND sma_20 < sma_50 THEN 'bearish'
            ELSE 'neutral' END AS trend_signal,
       calculated_at
FROM (SELECT * FROM technical_indicators QUALIFY date = max(date) OVER (PARTITION BY symbol)) newest
JOIN raw_prices USING (symbol, date)
