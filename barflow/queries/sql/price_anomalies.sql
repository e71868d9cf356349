-- uses: clean_prices
SELECT symbol, 'price_anomaly' AS check_name, 'critical' AS severity, date AS affected_date,
       printf('close=%.6f, high=%.6f, low=%.6f', close + 0, high + 0, low + 0) AS detail, close, high, low
FROM clean_prices
WHERE close <= 0 OR high < low OR close > high * 1.5
