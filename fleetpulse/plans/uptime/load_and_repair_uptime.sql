WITH keys AS (
    SELECT datetime, du_id FROM measurements
    UNION
    SELECT datetime, du_id FROM $distinct_samples
),
runs AS (
    SELECT *, dense_rank() OVER (ORDER BY datetime) - row_number() OVER (PARTITION BY du_id ORDER BY datetime) AS run
    FROM keys
),
loaded AS (
    SELECT *, (epoch_us(datetime) - epoch_us(min(datetime) OVER (PARTITION BY du_id, run))) * 0.000001 AS seconds
    FROM runs
)
SELECT datetime, du_id, true_uptime::DECIMAL(20, 6) AS old_uptime, seconds::DECIMAL(20, 6) AS new_uptime
FROM loaded LEFT JOIN $rows_in_runs USING (datetime, du_id)
WHERE true_uptime IS DISTINCT FROM seconds
