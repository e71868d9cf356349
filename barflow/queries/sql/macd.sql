-- uses: ema_steps
WITH RECURSIVE lines AS (
    SELECT symbol, date, step, fast - slow AS line FROM ema_steps WHERE fast IS NOT NULL
), signals AS (
    SELECT *, line AS signal FROM lines WHERE step = 1
    UNION ALL
    SELECT l.*, sign(l.line + 4 * p.signal) * ((2 * abs(l.line + 4 * p.signal) + 5) // 10)
    FROM signals p JOIN lines l ON l.symbol = p.symbol AND l.step = p.step + 1
)
SELECT symbol, date,
       sign(line) * ((abs(line) + 50) // 100) / 1e4 AS macd,
       sign(signal) * ((abs(signal) + 50) // 100) / 1e4 AS macd_signal,
       sign(line - signal) * ((abs(line - signal) + 50) // 100) / 1e4 AS macd_histogram
FROM signals
