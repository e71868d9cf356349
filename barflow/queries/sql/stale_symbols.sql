SELECT symbol, 'stale_data' AS check_name, 'critical' AS severity, max(date) AS affected_date,
       'Latest row is ' || (DATE '2025-07-01' - max(date)) || ' days behind current_date' AS detail
FROM raw_prices
GROUP BY symbol
HAVING DATE '2025-07-01' - max(date) > 2
