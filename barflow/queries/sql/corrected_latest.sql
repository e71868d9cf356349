-- prices: upsert_prices
-- uses: latest_indicators
SELECT * EXCLUDE (calculated_at) FROM latest_indicators
