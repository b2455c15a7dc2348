WITH readings AS (
    SELECT * FROM measurements
    WHERE temperature IS NOT NULL AND datetime BETWEEN '2025-04-02 22:47:30+00' AND '2025-04-03 22:47:30+00'
),
registered AS (
    SELECT du_id,
           100 * least(5 * count(DISTINCT epoch_us(datetime) // 300000000), 1441) / 1441 AS binned,
           100 * least(count(datetime), 1440) / 1440 AS effective
    FROM devices LEFT JOIN readings USING (du_id)
    GROUP BY du_id
),
observed AS (
    SELECT du_id,
           100 * count(temperature) FILTER (datetime BETWEEN '2025-04-02 22:47:00+00' AND '2025-04-03 22:47:00+00')
               / 1441 AS inclusive,
           100 * count(*) FILTER (datetime >= '2025-04-02 22:47:30+00' AND datetime < '2025-04-03 22:47:30+00')
               / 1440 AS half_open
    FROM measurements
    GROUP BY du_id
)
SELECT * FROM registered FULL JOIN observed USING (du_id)
