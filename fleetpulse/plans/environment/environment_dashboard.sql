SELECT du_id,
       min(temperature) AS temperature_min, max(temperature) AS temperature_max,
       min(voltage) AS voltage_min, max(voltage) AS voltage_max,
       any_value(binned) AS uptime_percentage, any_value(effective) AS effective_percentage
FROM $monthly_gauges
LEFT JOIN (
    SELECT du_id,
           round(avg(temperature)::DECIMAL(28, 10), 2)::DOUBLE AS temperature,
           round(avg(voltage)::DECIMAL(28, 10), 2)::DOUBLE AS voltage
    FROM measurements
    WHERE date_trunc('hour', datetime) IN (SELECT time FROM $time_range)
    GROUP BY du_id, date_trunc('hour', datetime)
) USING (du_id)
GROUP BY du_id
