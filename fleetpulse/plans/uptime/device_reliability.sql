WITH ticked AS (
    SELECT du_id, dense_rank() OVER (ORDER BY datetime) AS tick
    FROM measurements
    WHERE datetime = date_trunc('minute', datetime)
),
steps AS (
    SELECT *, lead(tick) OVER (PARTITION BY du_id ORDER BY tick) - tick - 1 AS missed, max(tick) OVER () AS last_tick
    FROM ticked
)
SELECT du_id,
       count(*) FILTER (tick < last_tick AND missed IS DISTINCT FROM 0) AS failures,
       count(*) AS up_ticks,
       up_ticks / nullif(failures, 0) AS ticks_per_failure,
       avg(nullif(missed, 0)) AS mean_ticks_down,
       max(nullif(missed, 0)) AS max_ticks_down,
       row_number() OVER (ORDER BY failures DESC, du_id) AS position
FROM steps
GROUP BY du_id
