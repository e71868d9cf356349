-- prices: daily_load
-- uses: latest_indicators
SELECT * FROM latest_indicators
