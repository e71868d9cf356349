-- uses: clean_edits
SELECT uid, [entry FOR entry IN coalesce(symbols, []) IF list_contains(removed, entry) IS NOT TRUE] AS symbols
FROM watchlists
FULL JOIN (SELECT uid, list(symbol) AS removed FROM clean_edits WHERE edit_type = 'remove' GROUP BY uid) USING (uid)
