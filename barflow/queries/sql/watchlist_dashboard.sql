-- uses: watched, trend_signal, rsi
SELECT uid, symbol, list_position, date, close AS latest_close, rsi_14, trend_signal
FROM watched LEFT JOIN (
    SELECT * FROM trend_signal LEFT JOIN rsi USING (symbol, date) QUALIFY date = max(date) OVER (PARTITION BY symbol)
) USING (symbol)
