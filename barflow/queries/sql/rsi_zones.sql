-- uses: day_totals, rsi
SELECT symbol, date, rsi_14,
       CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' WHEN rsi_14 >= 30 THEN 'neutral' END
           AS rsi_zone
FROM day_totals LEFT JOIN rsi USING (symbol, date)
