-- uses: price_history, indicator_history
SELECT *
FROM price_history
LEFT JOIN (SELECT * FROM indicator_history WHERE date < DATE '2025-07-01') USING (symbol, date)
ORDER BY symbol, date
