-- uses: ema_steps
SELECT symbol, date, fast / parts / 1e6 AS ema_12, slow / parts / 1e6 AS ema_26 FROM ema_steps
