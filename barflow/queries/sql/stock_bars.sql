-- uses: stock_rows
SELECT * FROM stock_rows WHERE symbol IS NOT NULL AND date IS NOT NULL
