WITH dated AS (SELECT *, datetime::DATE AS day FROM measurements)
SELECT day, du_id, count(temperature) AS up_minutes,
       100 * least(up_minutes, 1440) / 1440 AS uptime_percentage,
       CASE WHEN up_minutes >= 1152 THEN 80 WHEN up_minutes >= 720 THEN 50 ELSE 0 END AS band
FROM (SELECT day, du_id FROM (SELECT DISTINCT day FROM dated), devices) LEFT JOIN dated USING (day, du_id)
GROUP BY day, du_id
