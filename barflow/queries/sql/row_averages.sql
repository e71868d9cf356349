-- uses: clean_prices
SELECT symbol, date, close, place,
       sign(s20) * ((2 * abs(s20) + 100 * n20) // (200 * n20)) / 1e4 AS sma_20,
       sign(s50) * ((2 * abs(s50) + 100 * n50) // (200 * n50)) / 1e4 AS sma_50,
       sign(s200) * ((2 * abs(s200) + 100 * n200) // (200 * n200)) / 1e4 AS sma_200
FROM (
    SELECT *, sum(micros) OVER w20 AS s20, count(micros) OVER w20 AS n20,
              sum(micros) OVER w50 AS s50, count(micros) OVER w50 AS n50,
              sum(micros) OVER w200 AS s200, count(micros) OVER w200 AS n200
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date, close NULLS FIRST) AS place FROM clean_prices)
    WINDOW w20 AS (PARTITION BY symbol ORDER BY place ROWS 19 PRECEDING),
           w50 AS (PARTITION BY symbol ORDER BY place ROWS 49 PRECEDING),
           w200 AS (PARTITION BY symbol ORDER BY place ROWS 199 PRECEDING)
)
