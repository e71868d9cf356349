SELECT * EXCLUDE (seconds),
       seconds[(len(seconds) * 50 + 99) // 100] AS p50_seconds, seconds[(len(seconds) * 95 + 99) // 100] AS p95_seconds,
       seconds[-1] AS max_seconds
FROM (
    SELECT procedure_name, date_trunc('month', make_timestamp(epoch_us(started_at)))::DATE AS month_start,
           count(*) AS executions, count(*) FILTER (status = 'error') AS errors,
           coalesce(sum(rows_merged), 0)::BIGINT AS rows_merged,
           list_sort(list((epoch_us(finished_at) - epoch_us(started_at)) // 1000 / 1e3)
                     FILTER (status = 'success' AND finished_at IS NOT NULL)) AS seconds
    FROM (SELECT DISTINCT * FROM stage_results)
    GROUP BY procedure_name, month_start
)
