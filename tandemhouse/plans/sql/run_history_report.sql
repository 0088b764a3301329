WITH d AS (
    SELECT *, (data_interval_start AT TIME ZONE 'Asia/Shanghai')::DATE AS logical_date FROM batch_runs
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY logical_date
        ORDER BY start_date DESC NULLS LAST, run_id DESC) AS rn
    FROM d
)
SELECT logical_date, count(*)::BIGINT AS runs, count(*) FILTER (WHERE state = 'failed')::BIGINT AS failed_runs,
       max(run_id) FILTER (WHERE rn = 1) AS last_run_id, max(state) FILTER (WHERE rn = 1) AS last_state,
       bool_or(state = 'success') AS succeeded
FROM ranked GROUP BY logical_date
