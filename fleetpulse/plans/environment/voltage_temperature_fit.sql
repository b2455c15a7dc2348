WITH pairs AS (SELECT * FROM measurements WHERE voltage IS NOT NULL AND temperature > -60 AND temperature < 80),
lines AS (
    SELECT du_id, regr_slope(voltage, temperature) AS slope, regr_intercept(voltage, temperature) AS intercept
    FROM pairs
    GROUP BY du_id
    HAVING min(temperature) < max(temperature)
)
SELECT du_id, count(*) AS n, slope, intercept, sqrt(avg((voltage - intercept - slope * temperature) ** 2)) AS rmse
FROM pairs LEFT JOIN lines USING (du_id)
GROUP BY ALL
