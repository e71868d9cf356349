-- uses: coin_responses
-- A JSON value is cast by way of its text, in which only a number has no quotes or letters.
WITH points AS (
    SELECT payload_id, symbol, generate_subscripts(prices, 1) - 1 AS point_no, unnest(prices) AS pair
    FROM coin_responses WHERE is_readable
), volumes AS (
    SELECT payload_id, try_cast((pair -> 0)::VARCHAR AS DOUBLE) AS millis,
           last(try_cast((pair -> 1)::VARCHAR AS DOUBLE) ORDER BY place) AS volume
    FROM (SELECT payload_id, generate_subscripts(volumes, 1) AS place, unnest(volumes) AS pair FROM coin_responses)
    GROUP BY ALL
)
SELECT p.payload_id, point_no, symbol, try_cast((pair -> 0)::VARCHAR AS DOUBLE) AS millis,
       try_cast((pair -> 1)::VARCHAR AS DOUBLE) AS price, CASE WHEN v.millis IS NULL THEN 0 ELSE volume END AS volume
FROM points p LEFT JOIN volumes v ON v.payload_id = p.payload_id AND v.millis = try_cast((pair -> 0)::VARCHAR AS DOUBLE)
