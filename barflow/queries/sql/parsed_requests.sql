-- uses: client_keys, request_routes
SELECT *, make_timestamp(epoch_us(ts))::DATE AS request_date
FROM (SELECT DISTINCT request_id, ts, path, uid FROM api_requests)
JOIN client_keys USING (request_id)
JOIN request_routes USING (request_id)
