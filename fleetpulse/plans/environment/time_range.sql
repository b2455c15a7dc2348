SELECT *, date_trunc('hour', datetime) AS time
FROM measurements
WHERE datetime BETWEEN '2025-03-04 22:47:30+00' AND '2025-04-03 22:47:30+00'
