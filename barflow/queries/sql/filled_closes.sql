-- uses: compact_prices, missing_weekdays
SELECT d.symbol, d.date, k.close, k.date AS source_date, coalesce(k.date < d.date, false) AS carried
FROM (SELECT symbol, date FROM compact_prices UNION ALL SELECT * FROM missing_weekdays) d
ASOF LEFT JOIN (SELECT * FROM compact_prices WHERE close IS NOT NULL) k ON d.symbol = k.symbol AND d.date >= k.date
