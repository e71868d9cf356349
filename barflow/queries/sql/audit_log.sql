WITH failures AS (
    SELECT run_id, 'Failed child procedures: ' || string_agg(name, ', ' ORDER BY failed_at, name) AS message
    FROM (
        SELECT run_id, procedure_name AS name, min(started_at) AS failed_at
        FROM stage_results WHERE status = 'error' AND procedure_name <> 'sp_data_quality' GROUP BY ALL
    )
    GROUP BY run_id
), logged AS (
    SELECT DISTINCT run_id, procedure_name, started_at, finished_at, rows_merged, status, error_message
    FROM stage_results
    UNION ALL
    SELECT run_id, 'sp_run_all', min(started_at), max(finished_at), NULL,
           CASE WHEN message IS NULL THEN 'success' ELSE 'error' END, message
    FROM stage_results LEFT JOIN failures USING (run_id)
    WHERE run_id IS NOT NULL
    GROUP BY run_id, message
)
SELECT run_id, procedure_name, started_at, finished_at,
       (epoch_us(finished_at) - epoch_us(started_at)) // 1000 / 1e3 AS duration_seconds,
       rows_merged, status, error_message
FROM logged
