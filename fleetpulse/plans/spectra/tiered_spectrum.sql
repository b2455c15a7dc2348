SELECT du_id, CASE WHEN datetime >= '2025-03-03 22:47:30+00' THEN 'recent' ELSE 'old' END AS tier, frequency,
       avg(COLUMNS('chan_.'))
FROM $indexed_points
WHERE frequency > 0.1 AND datetime BETWEEN '2025-03-01 00:00:00+00' AND '2025-04-03 22:47:30+00'
GROUP BY du_id, tier, frequency
