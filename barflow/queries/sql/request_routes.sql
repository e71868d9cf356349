WITH routed AS (
    SELECT DISTINCT *, method || ' ' || path AS line,
           CASE WHEN line = 'GET /health' THEN 'health'
                WHEN line = 'GET /api/symbols' THEN 'symbols'
                WHEN regexp_full_match(line, 'GET /api/prices/[^/]+') THEN 'prices'
                WHEN regexp_full_match(line, 'GET /api/indicators/[^/]+') THEN 'indicators'
                WHEN regexp_full_match(line, 'GET /api/indicators/[^/]+/latest') THEN 'latest'
                WHEN line = 'GET /api/watchlist' THEN 'list_read'
                WHEN line = 'POST /api/watchlist' THEN 'list_add'
                WHEN regexp_full_match(line, 'DELETE /api/watchlist/[^/]+') THEN 'list_remove'
                ELSE 'other' END AS route,
           CASE WHEN json_valid(body) THEN body END::JSON AS sent,
           try_cast(regexp_extract(coalesce(days_param, '90'), '^[+-]?[0-9]+$') AS DOUBLE) AS number
    FROM api_requests
), checked AS (
    SELECT *,
           upper(CASE WHEN route IN ('prices', 'indicators', 'latest', 'list_remove') THEN split_part(path, '/', 4)
                      WHEN route = 'list_add' AND json_type(sent, 'symbol') = 'VARCHAR' THEN sent ->> 'symbol' END)
               AS symbol,
           CASE WHEN route = 'list_add' AND symbol IS NULL THEN 'malformed'
                WHEN route NOT IN ('prices', 'indicators') THEN NULL
                WHEN number IS NULL THEN 'malformed'
                WHEN number NOT BETWEEN 1 AND 1825 THEN 'out_of_range' END AS problem
    FROM routed
)
SELECT request_id, route, symbol,
       (CASE WHEN route IN ('prices', 'indicators') AND problem IS NULL THEN number END)::INT AS days, problem
FROM checked
