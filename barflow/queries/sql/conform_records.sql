-- Without the reason, which is free text.
WITH typed AS (
    SELECT record_id, batch_id, body, body ->> 'symbol' AS symbol, body ->> 'asset_type' AS asset_type,
           try_cast(regexp_extract(body ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
           try_cast(body ->> 'open' AS DOUBLE) AS open, try_cast(body ->> 'high' AS DOUBLE) AS high,
           try_cast(body ->> 'low' AS DOUBLE) AS low, try_cast(body ->> 'close' AS DOUBLE) AS close,
           try_cast(body ->> 'volume' AS DOUBLE) AS volume,
           try_cast(regexp_extract(body ->> 'ingested_at', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ)
               AS ingested_at
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(record) THEN record END::JSON AS body FROM bar_records)
), checked AS (
    SELECT *, coalesce(
        list_has_all(['symbol', 'asset_type', 'date', 'open', 'high', 'low', 'close', 'volume', 'ingested_at'],
                     json_keys(body))
        AND json_type(body, 'symbol') = 'VARCHAR' AND json_type(body, 'asset_type') = 'VARCHAR' AND date IS NOT NULL
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                         json_type(body, ['open', 'high', 'low', 'close', 'volume']))
        AND (ingested_at IS NULL) = ((body ->> 'ingested_at') IS NULL),
        false
    ) AS valid
    FROM typed
)
SELECT record_id, batch_id, valid,
       CASE WHEN valid THEN COLUMNS(* EXCLUDE (record_id, batch_id, valid, body)) END
FROM checked
