WITH waits AS (
    SELECT date_trunc('hour', date_record) AS time,
           CASE WHEN first_seen <= date_record THEN (epoch_us(date_record) - epoch_us(first_seen)) / 1e6 END AS wait
    FROM ledger LEFT JOIN (SELECT * FROM $route_file_events WHERE status != 'elsewhere') USING (filename)
),
hours AS (
    SELECT time, count(*) AS files, count(wait) AS timed, list(wait ORDER BY wait) AS sorted FROM waits GROUP BY time
)
SELECT time, files, timed,
       sorted[(timed + 1) // 2] AS p50_seconds, sorted[(95 * timed + 99) // 100] AS p95_seconds,
       sorted[timed] AS max_seconds
FROM hours
