SELECT DISTINCT * REPLACE (cleaned AS symbol)
FROM (
    SELECT *, upper(regexp_replace(symbol, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS cleaned
    FROM watchlist_edits
)
WHERE edit_type IN ('add', 'remove') AND cleaned <> ''
