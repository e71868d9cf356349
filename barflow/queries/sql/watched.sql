SELECT uid, symbol, min(place)::INT AS list_position
FROM (SELECT uid, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS place FROM watchlists)
WHERE symbol IS NOT NULL
GROUP BY uid, symbol
