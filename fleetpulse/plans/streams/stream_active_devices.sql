SELECT date_trunc('hour', datetime) AS time, count(DISTINCT du_id) AS count FROM measurements GROUP BY ALL
