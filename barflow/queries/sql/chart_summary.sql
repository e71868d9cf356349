-- uses: clean_prices, rsi
SELECT symbol, days, count(*) AS points, max(date) AS last_date,
       last(close ORDER BY date, close NULLS FIRST) AS last_close, count(rsi_14) > 0 AS has_rsi
FROM (SELECT *, unnest([30, 90, 180, 365]) AS days FROM clean_prices LEFT JOIN rsi USING (symbol, date))
WHERE date >= DATE '2025-07-01' - days
GROUP BY symbol, days
