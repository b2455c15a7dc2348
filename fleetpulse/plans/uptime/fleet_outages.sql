WITH ticks AS (SELECT datetime, list(du_id) AS present FROM measurements GROUP BY datetime),
steps AS (
    SELECT datetime AS last_tick, present, lead(datetime) OVER onward AS next_tick, lead(present) OVER onward AS back
    FROM ticks
    WINDOW onward AS (ORDER BY datetime)
)
SELECT last_tick, next_tick, ((epoch_us(next_tick) - epoch_us(last_tick)) * 0.000001)::DECIMAL(20, 6) AS gap_seconds,
       len(present) AS devices_before, len(back) AS devices_after,
       len(present) - len(list_intersect(present, back)) AS devices_lost
FROM steps
WHERE gap_seconds > 120
