-- uses: watched
WITH entries AS (SELECT uid, symbol, count(*) OVER (PARTITION BY symbol) AS watchers FROM watched)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_watchers,
       a.watchers AS watchers_a, b.watchers AS watchers_b, count(*) / (a.watchers + b.watchers - count(*)) AS overlap
FROM entries a JOIN entries b ON a.uid = b.uid AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.watchers, b.watchers
HAVING count(*) >= 2
