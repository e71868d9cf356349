SELECT symbol, date, open, high, low, close, volume
FROM raw_prices
WHERE date >= DATE '2025-07-01' - 90
ORDER BY symbol, date
