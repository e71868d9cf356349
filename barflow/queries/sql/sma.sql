-- uses: row_averages
SELECT * EXCLUDE (place) FROM row_averages
