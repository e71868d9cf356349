-- uses: technical_indicators
SELECT * EXCLUDE (calculated_at) FROM technical_indicators WHERE date >= DATE '2025-07-01' - 90 ORDER BY symbol, date
