-- uses: clean_edits, compact_prices
WITH bars AS (SELECT symbol, date, close FROM compact_prices WHERE close > 0)
SELECT seq, uid, symbol,
       max(date) FILTER (date <= added_on) AS entry_date, arg_max(close, date) FILTER (date <= added_on) AS entry_close,
       arg_max(close, date) AS last_close, last_close / entry_close - 1 AS total_return
FROM (SELECT *, make_timestamp(epoch_us(edited_at))::DATE AS added_on FROM clean_edits WHERE edit_type = 'add')
LEFT JOIN bars USING (symbol)
GROUP BY seq, uid, symbol
