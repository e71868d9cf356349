-- uses: compact_prices
SELECT * FROM compact_prices WHERE close > 0 AND (high < low OR close > high * 1.5) IS NOT TRUE
