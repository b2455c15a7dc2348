WITH keys AS (
    SELECT datetime, du_id FROM measurements
    UNION
    SELECT datetime, du_id FROM $distinct_samples
),
final AS (
    SELECT *, dense_rank() OVER (ORDER BY datetime) - row_number() OVER (PARTITION BY du_id ORDER BY datetime) AS new_run
    FROM keys
)
SELECT du_id, min(datetime) AS started, max(datetime) AS ended, count(*) AS ticks, count(*) - count(run) AS added,
       count(DISTINCT run) AS old_runs
FROM final LEFT JOIN $rows_in_runs USING (datetime, du_id)
GROUP BY du_id, new_run
