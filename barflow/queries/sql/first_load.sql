-- prices: first_prices
-- uses: technical_indicators
SELECT * FROM technical_indicators
