SELECT du_id, datetime AS last_seen, lead(datetime) OVER (PARTITION BY du_id ORDER BY datetime) AS resumed_at
FROM measurements
QUALIFY coalesce(resumed_at, max(datetime) OVER ()) > datetime + INTERVAL 120 SECOND
