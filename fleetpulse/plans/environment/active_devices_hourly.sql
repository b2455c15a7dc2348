WITH spine AS (SELECT TIMESTAMPTZ '2025-03-04 22:00:00+00' + to_hours(step) AS time FROM range(721) AS steps(step)),
counted AS (SELECT time, count(DISTINCT du_id) AS count FROM spine LEFT JOIN $time_range USING (time) GROUP BY time)
SELECT *, CASE WHEN count >= 60 THEN 60 WHEN count >= 30 THEN 30 ELSE 0 END AS band FROM counted
