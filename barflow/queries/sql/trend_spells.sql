-- uses: trend_signal
SELECT symbol, min(date) AS start_date, max(date) AS end_date, trend_signal, count(*) AS bars,
       first(close ORDER BY date) AS start_close, last(close ORDER BY date) AS end_close,
       max(date) = max(max(date)) OVER (PARTITION BY symbol) AS is_current
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
              - row_number() OVER (PARTITION BY symbol, trend_signal ORDER BY date) AS spell
    FROM trend_signal
)
GROUP BY symbol, trend_signal, spell
