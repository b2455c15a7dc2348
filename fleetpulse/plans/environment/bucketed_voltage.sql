WITH stamped AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, datetime) AS time FROM measurements),
slots AS (
    SELECT DISTINCT time FROM stamped WHERE datetime BETWEEN '2025-03-27 22:47:30+00' AND '2025-04-03 22:47:30+00'
),
means AS (SELECT time, du_id, avg(voltage) AS mean FROM stamped GROUP BY ALL)
SELECT time, du_id, round(mean::DECIMAL(28, 10), 2)::DOUBLE AS voltage
FROM (SELECT time, du_id FROM slots, devices) LEFT JOIN means USING (time, du_id)
