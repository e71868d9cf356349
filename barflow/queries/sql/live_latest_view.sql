-- uses: technical_indicators, latest_indicators, daily_load, daily_load_to_latest
SELECT 'before' AS moment, * REPLACE (TIMESTAMPTZ '2025-06-30 18:00:00Z' AS calculated_at) FROM latest_indicators
UNION ALL BY NAME
SELECT 'loaded' AS moment, p.asset_type, p.close AS latest_close, p.volume AS latest_volume,
       i.* REPLACE (TIMESTAMPTZ '2025-06-30 18:00:00Z' AS calculated_at),
       CASE WHEN isnan(p.close) THEN 'neutral'
            WHEN p.close > sma_20 AND sma_20 > sma_50 THEN 'bullish'
            WHEN p.close < sma_20 AND sma_20 < sma_50 THEN 'bearish' ELSE 'neutral' END AS trend_signal
FROM (FROM technical_indicators QUALIFY date = max(date) OVER (PARTITION BY symbol)) i
JOIN daily_load p USING (symbol, date)
UNION ALL BY NAME
SELECT 'refreshed' AS moment, n.* REPLACE (
    coalesce(n.rsi_14, o.rsi_14) AS rsi_14, coalesce(n.macd, o.macd) AS macd,
    coalesce(n.macd_signal, o.macd_signal) AS macd_signal, coalesce(n.macd_histogram, o.macd_histogram) AS macd_histogram,
    coalesce(n.bb_upper, o.bb_upper) AS bb_upper, coalesce(n.bb_lower, o.bb_lower) AS bb_lower)
FROM daily_load_to_latest n LEFT JOIN technical_indicators o USING (symbol, date)
