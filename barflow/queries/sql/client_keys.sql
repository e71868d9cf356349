SELECT DISTINCT request_id,
       CASE WHEN forwarded_for <> ''
            THEN regexp_replace(split_part(forwarded_for, ',', 1), '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')
            WHEN client_host <> '' THEN client_host ELSE 'unknown' END AS client_key
FROM api_requests
