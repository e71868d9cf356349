-- uses: parsed_requests
SELECT request_id, r.symbol, days, count(p.date) AS bars, min(p.date) AS first_date, max(p.date) AS last_date
FROM parsed_requests r
LEFT JOIN raw_prices p
    ON p.symbol = r.symbol AND p.date >= request_date - days AND coalesce(p.ingested_at, '-infinity') <= ts
WHERE route = 'prices' AND problem IS NULL
GROUP BY request_id, r.symbol, days
