SELECT uid, coalesce(symbols, []) AS symbols
FROM (SELECT DISTINCT uid FROM api_requests WHERE method = 'GET' AND path = '/api/watchlist' AND uid IS NOT NULL)
LEFT JOIN watchlists USING (uid)
