SELECT width_minutes, time_bucket(to_minutes(width_minutes), datetime) AS time, du_id,
       count(*) AS n_rows, avg(temperature) AS temperature, avg(voltage) AS voltage
FROM (SELECT *, unnest([1, 5, 10, 30, 60]) AS width_minutes FROM measurements)
GROUP BY ALL
