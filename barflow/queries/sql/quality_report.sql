-- uses: findings
SELECT 'run-1' AS run_id, TIMESTAMPTZ '2025-07-01 18:00:00Z' AS checked_at, * FROM findings
