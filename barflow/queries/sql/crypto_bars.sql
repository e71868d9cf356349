-- uses: coin_points
SELECT payload_id, point_no::INT AS point_no, symbol, 'crypto' AS asset_type,
       DATE '1970-01-01' + floor(millis / 86400000)::INT AS date,
       printf('%.6f', price)::DOUBLE AS open, open AS high, open AS low, open AS close,
       printf('%.2f', volume)::DOUBLE AS volume, TIMESTAMPTZ '2025-07-01 18:00:00Z' AS ingested_at
FROM coin_points
WHERE payload_id NOT IN (SELECT payload_id FROM coin_points WHERE millis + price + volume IS NULL)
