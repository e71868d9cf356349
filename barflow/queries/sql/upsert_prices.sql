-- uses: conform_records
WITH winners AS (
    SELECT * EXCLUDE (record_id, batch_id, valid)
    FROM conform_records WHERE valid
    QUALIFY record_id = max(record_id) OVER (PARTITION BY symbol, date)
)
SELECT * FROM raw_prices ANTI JOIN winners USING (symbol, date)
UNION ALL SELECT w.* REPLACE (p.ingested_at AS ingested_at) FROM winners w JOIN raw_prices p USING (symbol, date)
UNION ALL SELECT * FROM winners ANTI JOIN raw_prices USING (symbol, date)
