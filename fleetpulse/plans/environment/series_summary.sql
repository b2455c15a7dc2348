SELECT du_id, metric, count(value) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, datetime) AS last_not_null, max(datetime) FILTER (value IS NOT NULL) AS last_time
FROM (
    SELECT du_id, datetime, unnest(['temperature', 'voltage']) AS metric, unnest([temperature, voltage]) AS value
    FROM measurements
)
GROUP BY ALL
