SELECT du_id,
       100 * count(temperature) FILTER (datetime BETWEEN '2025-03-04 22:47:00+00' AND '2025-04-03 22:47:00+00') / 43201
           AS uptime_percentage
FROM measurements
GROUP BY du_id
