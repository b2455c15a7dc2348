SELECT du_id, datetime AS time, temperature, false AS is_marker FROM measurements
UNION ALL
SELECT du_id, datetime + INTERVAL 120 SECOND, NULL, true
FROM measurements
QUALIFY lead(datetime) OVER (PARTITION BY du_id ORDER BY datetime) > datetime + INTERVAL 120 SECOND
