-- uses: clean_prices
SELECT symbol, 'volume_spike' AS check_name, 'warning' AS severity, date AS affected_date,
       printf('volume=%.2f, avg_20d=%.2f', volume, avg_20d) AS detail, volume, avg_20d
FROM (
    SELECT *, sum(units) OVER w AS total, count(units) OVER w AS volumes,
           (sum(units) OVER w + 100000) // 200000 / 1e2 AS avg_20d
    FROM (SELECT *, round(volume * 1e6)::HUGEINT AS units FROM clean_prices)
    WINDOW w AS (PARTITION BY symbol ORDER BY date, volume NULLS FIRST ROWS 19 PRECEDING)
)
WHERE volumes = 20 AND total > 0 AND 20 * units > 10 * total
