WITH week AS (
    SELECT *, epoch_us(datetime) * 0.000001 AS second, dense_rank() OVER (ORDER BY datetime) AS tick
    FROM $time_range
    WHERE datetime >= '2025-03-27 22:47:00+00'
),
calls (call_name, du_id, seconds) AS (
    SELECT 'running_default', du, uptime FROM $running_uptime
    UNION ALL
    SELECT 'running_from', du, least(uptime, (epoch_us(dt) - epoch_us(min(dt) OVER ())) * 0.000001)
    FROM $running_uptime
    WHERE dt > '2025-03-27 22:32:00+00'
    UNION ALL
    SELECT 'in_range', du_id, coalesce(sum(credit), 0)
    FROM (SELECT DISTINCT du_id FROM measurements)
    LEFT JOIN (
        SELECT now.du_id,
               CASE WHEN now.tick = 1 THEN 60 WHEN now.second - before.second < 3600 THEN now.second - before.second END
                   AS credit
        FROM week AS now
        LEFT JOIN week AS before
            ON before.du_id = now.du_id AND before.tick = now.tick - 1 AND before.temperature NOT NULL
        WHERE now.temperature NOT NULL
    ) USING (du_id)
    GROUP BY du_id
    UNION ALL
    SELECT 'next_sample', du, uptime_seconds FROM $time_to_next_sample
    UNION ALL
    SELECT 'stored', du::BIGINT, uptime FROM $stored_uptime_series WHERE dt >= '2025-03-27 22:47:00+00'
)
SELECT call_name, du_id, count(*) AS n_rows, sum(seconds)::DECIMAL(30, 6) AS total_seconds FROM calls GROUP BY ALL
