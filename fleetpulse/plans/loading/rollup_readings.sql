SELECT datetime, du_id, avg(temperature) AS temperature, avg(voltage) AS voltage,
       count(*)::INTEGER AS weight, list(epoch_us(ts) ORDER BY ts) AS ts_list
FROM $distinct_samples
GROUP BY ALL
