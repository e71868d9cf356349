SELECT DISTINCT symbol, asset_type FROM raw_prices ORDER BY asset_type, symbol
