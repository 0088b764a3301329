WITH d AS (
    SELECT run_id,
           (data_interval_start AT TIME ZONE 'Asia/Shanghai')::DATE AS logical_date,
           ((start_date AT TIME ZONE 'Asia/Shanghai')::DATE - 2) AS cutoff_date
    FROM batch_runs
)
SELECT run_id, logical_date, logical_date - 1 AS load_date, logical_date - 2 AS previous_date,
       cutoff_date, cutoff_date = logical_date - 1 AS on_time
FROM d
