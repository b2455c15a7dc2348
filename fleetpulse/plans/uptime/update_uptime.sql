WITH bases AS (
    SELECT du_id, arg_max(uptime, datetime) AS base FROM measurements
    WHERE datetime <= '2025-03-10 12:00:30+00'
    GROUP BY ALL
),
later AS (
    SELECT *, (epoch_us(datetime) - epoch_us(min(datetime) OVER ())) * 0.000001 AS elapsed
    FROM $rows_in_runs
    WHERE datetime >= '2025-03-10 12:00:30+00'
)
SELECT datetime, du_id, temperature, voltage, weight,
       (CASE WHEN true_uptime >= elapsed THEN elapsed + coalesce(base, 0) ELSE true_uptime END)
           ::DECIMAL(20, 6) AS uptime,
       ts_list
FROM later LEFT JOIN bases USING (du_id)
UNION ALL
SELECT * FROM measurements WHERE datetime < '2025-03-10 12:00:30+00'
