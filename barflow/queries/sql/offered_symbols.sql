-- uses: symbol_universe, list_symbols
SELECT * FROM symbol_universe
UNION ALL SELECT * FROM list_symbols WHERE NOT EXISTS (FROM symbol_universe)
