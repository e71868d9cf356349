-- uses: day_totals
SELECT symbol, date,
       CASE WHEN falls = 0 THEN 100 ELSE (20001 * rises + falls) // (2 * (rises + falls)) / 1e2 END AS rsi_14
FROM (
    SELECT symbol, date, sum(greatest(change, 0)) OVER w AS rises, sum(greatest(-change, 0)) OVER w AS falls
    FROM (
        SELECT symbol, date, fine_close - lag(fine_close) OVER (PARTITION BY symbol ORDER BY date) AS change
        FROM day_totals WHERE closes > 0
    )
    WHERE change IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
)
