-- uses: clean_prices
SELECT * EXCLUDE (micros), count(*) OVER (PARTITION BY symbol, date) AS copies
FROM clean_prices
QUALIFY row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY ingested_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, open DESC NULLS LAST, asset_type DESC
) = 1
