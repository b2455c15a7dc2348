-- Every frequency bin of every whole trace, by the direct Fourier sum.
WITH traces AS (
    SELECT datetime, du_id, ts, len, unnest([0, 1, 2, 3]) AS channel,
           unnest([trace_0, trace_1, trace_2, trace_3]) AS trace
    FROM $distinct_samples
),
points AS (
    SELECT * EXCLUDE (trace), unnest(trace) AS x, unnest(range(len)) AS j FROM traces WHERE list_count(trace) = len
)
SELECT datetime, du_id, ts, len, channel, k,
       (sum(x * cos(2 * pi() * (j * k % len) / len)) ** 2 + sum(x * sin(2 * pi() * (j * k % len) / len)) ** 2) / len
           AS power
FROM (SELECT *, unnest(generate_series(0, len // 2)) AS k FROM points)
GROUP BY datetime, du_id, ts, len, channel, k
