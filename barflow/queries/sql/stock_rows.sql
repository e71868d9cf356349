SELECT arrival, fetch_id,
       nullif(upper(regexp_replace(symbol, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')), '') AS symbol,
       'stock' AS asset_type,
       CASE WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') THEN try_cast(date[:10] AS DATE) END AS date,
       printf('%.6f', if(isnan(open), NULL, open))::DOUBLE AS open,
       printf('%.6f', if(isnan(high), NULL, high))::DOUBLE AS high,
       printf('%.6f', if(isnan(low), NULL, low))::DOUBLE AS low,
       printf('%.6f', if(isnan(close), NULL, close))::DOUBLE AS close,
       if(isnan(volume), NULL, volume) AS volume, TIMESTAMPTZ '2025-07-01 18:00:00Z' AS ingested_at
FROM stock_history
