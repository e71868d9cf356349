SELECT DISTINCT upper(regexp_replace(entry, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS symbol, asset_type
FROM (SELECT unnest(string_split(symbols_csv, ',')) AS entry, asset_type FROM symbol_lists)
WHERE asset_type IN ('stock', 'crypto') AND symbol <> ''
ORDER BY asset_type DESC, symbol
