-- uses: day_averages, ema
SELECT * FROM day_averages JOIN ema USING (symbol, date)
