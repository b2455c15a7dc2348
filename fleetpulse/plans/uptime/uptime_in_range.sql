WITH ticked AS (SELECT *, epoch_us(datetime) AS us, dense_rank() OVER (ORDER BY datetime) AS tick FROM $time_range),
credits AS (
    SELECT du_id,
           CASE WHEN tick = 1 THEN 60000000
                WHEN lag(tick) OVER own = tick - 1 AND us - lag(us) OVER own < 3600000000 THEN us - lag(us) OVER own
           END AS credit
    FROM ticked
    WHERE temperature IS NOT NULL
    WINDOW own AS (PARTITION BY du_id ORDER BY tick)
),
totals AS (
    SELECT du_id, coalesce(sum(credit), 0) AS up, (SELECT max(us) - min(us) + 60000000 FROM ticked) AS span
    FROM (SELECT DISTINCT du_id FROM measurements) LEFT JOIN credits USING (du_id)
    GROUP BY du_id
)
SELECT du_id AS du, (up::BIGINT * 0.000001)::DECIMAL(20, 6) AS uptime_seconds,
       coalesce(round((up * 100000 // span)::BIGINT * 0.001, 2), 0)::DECIMAL(5, 2) AS uptime_percentage
FROM totals
