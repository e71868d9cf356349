-- uses: row_averages
SELECT symbol, date, sma_20, sma_50, sma_200
FROM row_averages
QUALIFY place = max(place) OVER (PARTITION BY symbol, date)
