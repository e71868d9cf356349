-- uses: dedupe_keep_last, compact_prices
SELECT symbol, date, CASE WHEN is_new THEN 'new' WHEN fields <> '' THEN 'changed' ELSE 'same' END AS revision,
       CASE WHEN is_new THEN '' ELSE fields END AS changed_fields, old_close, new_close
FROM (
    SELECT symbol, date, s.copies IS NULL AS is_new, s.close AS old_close, f.close AS new_close,
           concat_ws(',', CASE WHEN f.asset_type <> s.asset_type THEN 'asset_type' END,
                          CASE WHEN f.open IS DISTINCT FROM s.open THEN 'open' END,
                          CASE WHEN f.high IS DISTINCT FROM s.high THEN 'high' END,
                          CASE WHEN f.low IS DISTINCT FROM s.low THEN 'low' END,
                          CASE WHEN f.close IS DISTINCT FROM s.close THEN 'close' END,
                          CASE WHEN f.volume IS DISTINCT FROM s.volume THEN 'volume' END) AS fields
    FROM dedupe_keep_last f LEFT JOIN compact_prices s USING (symbol, date)
)
