-- uses: daily_returns
SELECT symbol, count(*) AS observations, regr_intercept(daily_return, market) AS alpha,
       regr_slope(daily_return, market) AS beta,
       CASE WHEN count(DISTINCT daily_return) > 1 THEN regr_r2(daily_return, market) END AS r_squared
FROM (SELECT *, median(daily_return) OVER (PARTITION BY date, asset_type) AS market FROM daily_returns)
GROUP BY symbol
HAVING count(*) >= 60 AND count(DISTINCT market) > 1
