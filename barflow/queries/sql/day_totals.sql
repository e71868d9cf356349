-- uses: clean_prices
-- A day's mean close is total / closes millionths. As fine_close it is 720720 times that, a whole
-- number for up to 16 versions.
SELECT symbol, date, sum(micros) AS total, count(micros) AS closes, count(*) AS bars,
       sum(micros) * 720720 // count(micros) AS fine_close
FROM clean_prices
GROUP BY symbol, date
