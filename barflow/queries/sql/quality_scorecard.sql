-- uses: clean_prices, missing_weekdays, date_gaps, price_anomalies, volume_spikes
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       count(*) - count(DISTINCT date) AS repeated_bars, count(*) - count(close) AS null_closes,
       (SELECT count(*) FROM missing_weekdays m WHERE m.symbol = p.symbol) AS missing_days,
       (SELECT count(*) FROM date_gaps g WHERE g.symbol = p.symbol) AS gaps,
       (SELECT count(*) FROM price_anomalies a WHERE a.symbol = p.symbol) AS anomalies,
       (SELECT count(*) FROM volume_spikes v WHERE v.symbol = p.symbol) AS spikes,
       DATE '2025-07-01' - max(date) > 2 AS stale
FROM clean_prices p
GROUP BY symbol
