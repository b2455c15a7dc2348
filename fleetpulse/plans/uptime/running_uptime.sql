WITH recent AS (SELECT * FROM $rows_in_runs WHERE datetime > '2023-12-31 23:45:00+00'),
cells AS (FROM (SELECT DISTINCT datetime FROM recent), (SELECT DISTINCT du_id FROM measurements))
SELECT datetime AS dt, du_id AS du,
       least(coalesce(true_uptime, 0), (epoch_us(datetime) - epoch_us(min(datetime) OVER ())) * 0.000001)
           ::DECIMAL(20, 6) AS uptime
FROM cells LEFT JOIN recent USING (datetime, du_id)
