-- uses: latest_indicators, request_routes
SELECT *
FROM latest_indicators
WHERE symbol IN (SELECT symbol FROM request_routes WHERE route = 'latest')
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY if(isnan(latest_close), NULL, latest_close) DESC NULLS LAST,
             if(isnan(latest_volume), NULL, latest_volume) DESC NULLS LAST, asset_type DESC
) = 1
