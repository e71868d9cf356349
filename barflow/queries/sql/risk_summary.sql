-- uses: daily_returns
SELECT symbol, year(date)::INT AS calendar_year, count(*) AS observations,
       last(close ORDER BY date) / any_value(opening) - 1 AS total_return,
       stddev_pop(daily_return) AS volatility, max(1 - close / greatest(opening, highest)) AS max_drawdown
FROM (
    SELECT *, first(previous_close) OVER w AS opening, max(close) OVER w AS highest
    FROM daily_returns
    WINDOW w AS (PARTITION BY symbol, year(date) ORDER BY date)
)
GROUP BY symbol, calendar_year
