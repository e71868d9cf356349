-- uses: series_bars, clean_prices
SELECT symbol, asset_type, factor, count(*) AS compared_days, count(*) FILTER (fits) AS restated_days,
       min(date) FILTER (fits) AS first_date, max(date) FILTER (fits) AS last_date
FROM (
    SELECT symbol, asset_type, date, median(f.close / s.close) OVER (PARTITION BY symbol, asset_type) AS factor,
           abs(f.close / s.close / factor - 1) <= 0.01 AS fits
    FROM series_bars f
    JOIN (SELECT DISTINCT ON (symbol, asset_type, date) * FROM clean_prices
          ORDER BY ingested_at DESC NULLS LAST, close DESC NULLS LAST) s USING (symbol, asset_type, date)
    WHERE s.close > 0 AND f.close > 0
)
WHERE greatest(factor, 1 / factor) >= 1.1
GROUP BY symbol, asset_type, factor
HAVING restated_days >= 5 AND 2 * restated_days > compared_days
