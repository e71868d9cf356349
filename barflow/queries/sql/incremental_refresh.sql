-- uses: technical_indicators, corrected_indicators, conform_records
SELECT symbol, date, n.sma_20, n.sma_50, n.sma_200, n.ema_12, n.ema_26,
       coalesce(n.rsi_14, o.rsi_14) AS rsi_14, coalesce(n.macd, o.macd) AS macd,
       coalesce(n.macd_signal, o.macd_signal) AS macd_signal,
       coalesce(n.macd_histogram, o.macd_histogram) AS macd_histogram,
       coalesce(n.bb_upper, o.bb_upper) AS bb_upper, coalesce(n.bb_lower, o.bb_lower) AS bb_lower,
       CASE WHEN symbol IN (SELECT symbol FROM conform_records WHERE valid) THEN n.calculated_at
            ELSE TIMESTAMPTZ '2025-06-30 18:00:00Z' END AS calculated_at
FROM corrected_indicators n LEFT JOIN technical_indicators o USING (symbol, date)
