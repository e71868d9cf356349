SELECT symbol, missing_date::DATE AS missing_date
FROM (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS missing_date
    FROM raw_prices GROUP BY symbol
)
WHERE isodow(missing_date) <= 5
EXCEPT
SELECT symbol, date FROM raw_prices
