-- uses: moving_averages, rsi, macd, bollinger_bands
SELECT *, TIMESTAMPTZ '2025-07-01 18:00:00Z' AS calculated_at
FROM moving_averages
LEFT JOIN rsi USING (symbol, date)
LEFT JOIN macd USING (symbol, date)
LEFT JOIN bollinger_bands USING (symbol, date)
