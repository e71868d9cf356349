-- uses: daily_returns, trend_signal
SELECT date, r.asset_type, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY date, r.asset_type, side ORDER BY abs(daily_return) DESC, symbol))::INT
           AS place,
       symbol, daily_return, trend_signal
FROM daily_returns r JOIN trend_signal USING (symbol, date)
WHERE daily_return <> 0
QUALIFY place <= 10
