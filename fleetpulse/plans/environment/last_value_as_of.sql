SELECT du_id, metric, datetime AS last_time, value
FROM (
    SELECT du_id, datetime,
           unnest(['temperature', 'voltage', 'uptime']) AS metric,
           unnest([temperature, voltage, uptime::DOUBLE]) AS value
    FROM measurements
)
WHERE value IS NOT NULL AND datetime <= '2025-04-03 22:47:30+00'
QUALIFY row_number() OVER (PARTITION BY du_id, metric ORDER BY datetime DESC) = 1
