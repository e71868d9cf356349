-- uses: dedupe_keep_last
SELECT * EXCLUDE (copies) FROM dedupe_keep_last
