SELECT du_id,
       count(*) FILTER (datetime >= '2025-03-04 22:47:30+00' AND datetime < '2025-04-03 22:47:30+00') AS up_minutes,
       43200::DOUBLE AS total_minutes,
       100 * up_minutes / 43200 AS uptime_percentage,
       row_number() OVER (ORDER BY up_minutes, du_id) AS position
FROM measurements
GROUP BY du_id
