-- uses: watched, findings
SELECT uid, count(DISTINCT symbol) AS affected_symbols,
       count(DISTINCT symbol) FILTER (check_name = 'stale_data') AS stale_count,
       count(*) AS findings, max(affected_date) AS newest_affected_date
FROM watched JOIN findings USING (symbol)
WHERE severity = 'critical'
GROUP BY uid
