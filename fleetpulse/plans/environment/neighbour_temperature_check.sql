WITH hourly AS (
    SELECT date_trunc('hour', datetime) AS time, du_id, avg(temperature) AS temperature
    FROM measurements SEMI JOIN devices USING (du_id)
    WHERE temperature IS NOT NULL
    GROUP BY ALL
),
nearby AS (
    SELECT time, pairs.du_id, temperature AS theirs
    FROM $device_distances AS pairs JOIN hourly ON hourly.du_id = pairs.other
    WHERE metres <= 1500
)
SELECT time, du_id, temperature, count(theirs) AS neighbours, median(theirs) AS neighbour_median
FROM hourly LEFT JOIN nearby USING (time, du_id)
GROUP BY ALL
