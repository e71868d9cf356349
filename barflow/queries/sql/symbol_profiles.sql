-- uses: daily_returns, compact_prices
SELECT symbol, median(abs(daily_return)) AS typical_move, avg((daily_return > 0)::INT) AS up_share,
       avg(ln(1 + if(volume > 0, volume, 0))) AS log_volume
FROM daily_returns JOIN compact_prices USING (symbol, date)
GROUP BY symbol
HAVING count(*) >= 60
