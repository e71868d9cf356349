-- uses: stock_bars, crypto_bars, failed_fetches
SELECT *, row_number() OVER (ORDER BY arrival NULLS LAST, payload_id, point_no) AS turn
FROM (SELECT * FROM stock_bars ANTI JOIN failed_fetches USING (asset_type, fetch_id) UNION ALL BY NAME FROM crypto_bars)
