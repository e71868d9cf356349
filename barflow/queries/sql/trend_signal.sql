-- uses: compact_prices, day_averages
SELECT symbol, date, asset_type, close, sma_20, sma_50,
       CASE WHEN close > sma_20 AND sma_20 > sma_50 THEN 'bullish'
            WHEN close < sma_20 AND sma_20 < sma_50 THEN 'bearish'
            ELSE 'neutral' END AS trend_signal
FROM compact_prices JOIN day_averages USING (symbol, date)
