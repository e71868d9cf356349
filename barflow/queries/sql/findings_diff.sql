-- uses: findings, findings_after_load
SELECT symbol, check_name, affected_date, severity,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'new' WHEN rows_after = 0 THEN 'resolved' ELSE 'open' END AS state
FROM (SELECT *, false AS is_after FROM findings UNION ALL SELECT *, true FROM findings_after_load)
GROUP BY symbol, check_name, affected_date, severity
