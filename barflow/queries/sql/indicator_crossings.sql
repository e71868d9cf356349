-- uses: technical_indicators, compact_prices
SELECT symbol, date, line_pair, CASE WHEN gap > 0 THEN 'up' ELSE 'down' END AS direction,
       lag(date) OVER w AS previous_date
FROM (
    SELECT symbol, date,
           unnest(['sma_20/sma_50', 'sma_50/sma_200', 'macd/macd_signal', 'close/bb_upper', 'close/bb_lower',
                   'rsi_14/70', 'rsi_14/30']) AS line_pair,
           unnest([sma_20 - sma_50, sma_50 - sma_200, macd - macd_signal, close - bb_upper, close - bb_lower,
                   rsi_14 - 70, rsi_14 - 30]) AS gap
    FROM technical_indicators JOIN compact_prices USING (symbol, date)
)
WHERE gap <> 0
WINDOW w AS (PARTITION BY symbol, line_pair ORDER BY date)
QUALIFY sign(gap) <> sign(lag(gap) OVER w)
