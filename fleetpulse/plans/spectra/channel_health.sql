WITH powers AS (
    SELECT du_id, channel, avg(value) FILTER (freq > 0.1) AS power
    FROM (SELECT DISTINCT du_id, unnest([0, 1, 2, 3]) AS channel FROM spectra)
    LEFT JOIN $channel_points USING (du_id, channel)
    GROUP BY ALL
)
SELECT *, median(power) OVER (PARTITION BY channel) AS fleet_median,
       CASE WHEN power IS NULL THEN 'missing'
            WHEN power < fleet_median / 10 THEN 'dead'
            WHEN power > fleet_median * 10 THEN 'noisy'
            ELSE 'ok' END AS status
FROM powers
