WITH hours AS (
    SELECT DISTINCT date_trunc('hour', datetime) AS time FROM measurements
    WHERE datetime BETWEEN '2025-03-04 22:47:30+00' AND '2025-04-03 22:47:30+00'
),
means AS (SELECT date_trunc('hour', datetime) AS time, du_id, avg(temperature) AS mean FROM measurements GROUP BY ALL)
SELECT time, du_id, round(mean::DECIMAL(28, 10), 2)::DOUBLE AS temperature
FROM (SELECT time, du_id FROM hours, devices) LEFT JOIN means USING (time, du_id)
