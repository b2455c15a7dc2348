WITH traces AS (
    SELECT date_trunc('hour', ts) AS time, du_id, len, unnest([0, 1, 2, 3]) AS channel,
           unnest([trace_0, trace_1, trace_2, trace_3]) AS trace
    FROM $distinct_samples
),
judged AS (
    SELECT *, CASE WHEN list_count(trace) = len THEN trace END AS usable, list_avg(usable) AS level
    FROM traces WHERE len(trace) > 0
)
SELECT time, du_id, channel, count(*) AS n_traces, count(usable) AS n_usable, avg(level) AS baseline,
       median(list_stddev_pop(usable)) AS noise, max(list_max([abs(x - level) FOR x IN usable])) AS peak
FROM judged GROUP BY ALL
