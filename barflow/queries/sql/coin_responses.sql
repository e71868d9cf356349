SELECT payload_id,
       nullif(upper(regexp_replace(coin_id, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')), '') AS symbol,
       json_extract(body, '$.prices[*]') AS prices, json_extract(body, '$.total_volumes[*]') AS volumes,
       coalesce(
           symbol IS NOT NULL AND http_status < 400 AND json_type(body) = 'OBJECT'
           AND coalesce(json_type(body, '$.prices'), 'ARRAY') = 'ARRAY'
           AND coalesce(json_type(body, '$.total_volumes'), 'ARRAY') = 'ARRAY'
           AND len([pair FOR pair IN prices || volumes IF json_array_length(pair) IS DISTINCT FROM 2]) = 0,
           false
       ) AS is_readable
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS body FROM crypto_payloads)
