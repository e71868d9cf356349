-- Stored prices with NaN as null, and the close in whole millionths.
SELECT symbol, asset_type, date,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
       if(isnan(volume), NULL, volume) AS volume, ingested_at,
       round(if(isnan(close), NULL, close) * 1e6)::HUGEINT AS micros
FROM raw_prices
