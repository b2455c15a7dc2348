-- Both gauges of every registered device over the last 30 days.
SELECT du_id,
       100 * least(5 * count(DISTINCT epoch_us(datetime) // 300000000), 43201) / 43201 AS binned,
       100 * least(count(datetime), 43200) / 43200 AS effective
FROM devices LEFT JOIN (SELECT * FROM $time_range WHERE temperature IS NOT NULL) USING (du_id)
GROUP BY du_id
