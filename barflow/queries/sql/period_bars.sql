-- uses: compact_prices
SELECT symbol, period, date_trunc(period, date)::DATE AS period_start,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
       sum(volume::DECIMAL(30, 4))::VARCHAR::DOUBLE AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM compact_prices)
GROUP BY ALL
