-- uses: stock_rows, coin_responses, coin_points
-- Without the reason, which is free text.
SELECT asset_type, fetch_id, min(symbol) AS symbol
FROM stock_rows
GROUP BY asset_type, fetch_id
HAVING bool_or(stock_rows.symbol IS NULL OR date IS NULL)
UNION ALL
SELECT 'crypto', payload_id, symbol
FROM coin_responses
WHERE NOT is_readable OR payload_id IN (SELECT payload_id FROM coin_points WHERE millis + price + volume IS NULL)
