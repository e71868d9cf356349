-- uses: date_gaps, price_anomalies, stale_symbols, volume_spikes
SELECT * FROM date_gaps
UNION ALL SELECT * EXCLUDE (close, high, low) FROM price_anomalies
UNION ALL SELECT * FROM stale_symbols
UNION ALL SELECT * EXCLUDE (volume, avg_20d) FROM volume_spikes
