SELECT du_id,
       count(*) FILTER (uptime IS NULL) AS n_unset,
       count(*) FILTER (uptime = true_uptime) AS n_right,
       count(*) FILTER (uptime != true_uptime) AS n_stale,
       max(abs(uptime - true_uptime))::DECIMAL(20, 6) AS max_error,
       min(datetime) FILTER (uptime IS DISTINCT FROM true_uptime) AS repair_from
FROM $rows_in_runs
GROUP BY du_id
