-- prices: daily_load
-- uses: findings
SELECT * FROM findings
