SELECT du_id, du_id IN (SELECT du_id FROM devices) AS registered, count(*) AS n_rows, max(datetime) AS last_seen,
       arg_max(temperature, datetime) AS temperature, arg_max(voltage, datetime) AS voltage
FROM measurements
GROUP BY du_id
