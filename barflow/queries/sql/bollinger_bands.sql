-- uses: day_totals
-- A band is (total +/- sqrt(square)) / n. The root is found to the whole number, and a root that is not
-- whole counts as that plus a half, which rounds the same way.
WITH frames AS (
    SELECT symbol, date, count(*) OVER w AS n, sum(fine_close) OVER w AS total,
           4 * (count(*) OVER w * sum(fine_close * fine_close) OVER w - sum(fine_close) OVER w * sum(fine_close) OVER w)
               AS square
    FROM day_totals WHERE closes > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
), bands AS (
    SELECT symbol, date, n * 720720 * 100 AS half_step,
           sqrt(square)::HUGEINT + 1 AS guess, (guess + square // guess) // 2 AS better,
           better - (better * better > square)::INT AS root, 2 * root + (root * root < square)::INT AS reach,
           2 * total + reach AS above, 2 * total - reach AS below
    FROM frames
)
SELECT symbol, date,
       sign(above) * ((abs(above) + half_step) // (2 * half_step)) / 1e4 AS bb_upper,
       sign(below) * ((abs(below) + half_step) // (2 * half_step)) / 1e4 AS bb_lower
FROM bands
