WITH ticked AS (FROM $rows_in_runs),
runs AS (
    SELECT du_id, min(datetime) AS started, max(datetime) AS ended, count(*) AS ticks, max(tick) + 1 AS tick
    FROM ticked
    GROUP BY du_id, run
)
SELECT du_id, started, ended, ticks, ((epoch_us(ended) - epoch_us(started)) * 0.000001)::DECIMAL(20, 6) AS up_seconds,
       missed_at,
       ((epoch_us(lead(started) OVER (PARTITION BY du_id ORDER BY started)) - epoch_us(missed_at)) * 0.000001)
           ::DECIMAL(20, 6) AS down_seconds
FROM runs LEFT JOIN (SELECT DISTINCT tick, datetime AS missed_at FROM ticked) USING (tick)
