-- uses: clean_edits
SELECT uid, stored || [entry FOR entry IN coalesce(added, []) IF NOT list_contains(stored, entry)] AS symbols
FROM (
    SELECT uid, coalesce(symbols, []) AS stored, added
    FROM watchlists FULL JOIN (
        SELECT uid, list(symbol ORDER BY seq) AS added
        FROM (SELECT uid, symbol, min(seq) AS seq FROM clean_edits WHERE edit_type = 'add' GROUP BY ALL)
        GROUP BY uid
    ) USING (uid)
)
