WITH means AS (
    SELECT date_trunc('hour', datetime) AS time, du_id, avg(temperature) AS mean FROM measurements GROUP BY ALL
),
hours AS (SELECT DISTINCT time FROM means),
filled AS (
    SELECT time, list(mean ORDER BY du_id) AS cells
    FROM (SELECT time, du_id FROM hours, devices) LEFT JOIN means USING (time, du_id)
    GROUP BY time
)
SELECT time, coalesce(cells, []) AS temperatures FROM hours LEFT JOIN filled USING (time)
