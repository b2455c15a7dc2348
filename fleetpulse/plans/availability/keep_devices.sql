WITH cells AS (
    SELECT du_id, unnest(['binned', 'effective']) AS gauge, unnest([binned, effective]) AS value FROM $monthly_gauges
)
SELECT gauge,
       max(value) FILTER (du_id = 9991) AS du_9991,
       max(value) FILTER (du_id = 9992) AS du_9992,
       max(value) FILTER (du_id = 9995) AS du_9995,
       max(value) FILTER (du_id = 9996) AS du_9996,
       max(value) FILTER (du_id = 10000) AS du_10000,
       max(value) FILTER (du_id = 10002) AS du_10002
FROM (SELECT unnest(['binned', 'effective']) AS gauge) LEFT JOIN cells USING (gauge)
GROUP BY gauge
