-- uses: parsed_requests
SELECT date_trunc('minute', ts) AS minute_start, route, count(*) AS requests, count(DISTINCT client_key) AS client_count
FROM parsed_requests
GROUP BY ALL
