-- uses: day_totals
SELECT symbol, date, total / closes / 1e6 AS close, bars, closes FROM day_totals
