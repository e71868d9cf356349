-- uses: conform_records
WITH batches AS (
    SELECT batch_id, CASE WHEN bool_and(valid) THEN 'merged' ELSE 'refused' END AS status,
           count(*) AS records, count(*) FILTER (NOT valid) AS invalid_records
    FROM conform_records GROUP BY batch_id
), merged AS (
    SELECT DISTINCT batch_id, symbol, date FROM conform_records JOIN batches USING (batch_id) WHERE status = 'merged'
), effects AS (
    SELECT batch_id,
           EXISTS (FROM raw_prices p WHERE p.symbol = m.symbol AND p.date = m.date)
           OR batch_id > min(batch_id) OVER (PARTITION BY symbol, date) AS is_update
    FROM merged m
)
SELECT batches.*, count(*) FILTER (NOT is_update) AS inserted, count(*) FILTER (is_update) AS updated
FROM batches LEFT JOIN effects USING (batch_id)
GROUP BY ALL
