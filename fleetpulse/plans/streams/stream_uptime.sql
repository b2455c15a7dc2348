SELECT datetime, du_id, true_uptime::DECIMAL(20, 6) AS uptime FROM $rows_in_runs
