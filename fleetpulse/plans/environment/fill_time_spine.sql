WITH spine AS (SELECT TIMESTAMPTZ '2025-03-27 22:00:00+00' + to_hours(step) AS time FROM range(169) AS steps(step)),
week AS (SELECT * FROM $time_range WHERE datetime >= '2025-03-27 22:47:30+00')
SELECT time, du_id, count(datetime) AS n_rows, avg(temperature) AS temperature
FROM (SELECT time, du_id FROM spine, devices) LEFT JOIN week USING (time, du_id)
GROUP BY ALL
