-- uses: symbol_universe, watched
SELECT symbol, count(asset_type) > 0 AS configured, max(date) AS last_date, count(uid) AS watchers,
       CASE WHEN configured AND last_date IS NOT NULL THEN 'tracked' WHEN configured THEN 'never_loaded'
            WHEN last_date IS NOT NULL THEN 'dropped' ELSE 'watched_only' END AS status
FROM (
    SELECT * FROM symbol_universe
    UNION ALL BY NAME SELECT symbol, date FROM raw_prices
    UNION ALL BY NAME SELECT symbol, uid FROM watched
)
GROUP BY symbol
