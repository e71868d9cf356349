-- uses: missing_weekdays
SELECT symbol, 'missing_date_gap' AS check_name, 'critical' AS severity, min(missing_date) AS affected_date,
       'Missing trading dates from ' || min(missing_date) || ' to ' || max(missing_date)
           || ' (' || count(*) || ' consecutive days)' AS detail
FROM (
    SELECT *, missing_date - (row_number() OVER (PARTITION BY symbol ORDER BY missing_date))::INT AS run
    FROM missing_weekdays
)
GROUP BY symbol, run
HAVING count(*) > 3
