SELECT datetime AS date, du_id AS du,
       ((epoch_us(lead(datetime, 1, datetime) OVER (PARTITION BY du_id ORDER BY datetime)) - epoch_us(datetime))
           * 0.000001)::DECIMAL(20, 6) AS uptime_seconds
FROM measurements
