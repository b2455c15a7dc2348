SELECT ((epoch_us(max(datetime)) - epoch_us(min(datetime))) * 0.000001 + 60)::DECIMAL(20, 6) AS duration,
       min(datetime) AS min_time, max(datetime) AS max_time
FROM $time_range
