SELECT time_bucket(INTERVAL 10 MINUTE, datetime) AS time, du_id, avg(temperature) AS temperature,
       avg(voltage) AS voltage
FROM measurements
WHERE datetime BETWEEN '2025-03-27 22:47:30+00' AND '2025-04-03 22:47:30+00'
GROUP BY ALL
