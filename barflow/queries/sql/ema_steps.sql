-- uses: day_totals
-- Each EMA is a fraction of millionths: fast / parts and slow / parts. Only a first day has parts > 1.
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS step FROM day_totals
), steps AS (
    SELECT symbol, date, step, total AS fast, total AS slow, closes AS parts FROM days WHERE step = 1
    UNION ALL
    SELECT symbol, date, step,
           sign(f) * ((2 * abs(f) + 13 * n) // (26 * n)), sign(s) * ((2 * abs(s) + 27 * n) // (54 * n)), 1
    FROM (
        SELECT d.symbol, d.date, d.step, d.closes * p.parts AS n,
               2 * d.total * p.parts + 11 * p.fast * d.closes AS f,
               2 * d.total * p.parts + 25 * p.slow * d.closes AS s
        FROM steps p JOIN days d ON d.symbol = p.symbol AND d.step = p.step + 1
    )
)
SELECT * FROM steps
