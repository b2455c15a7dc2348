WITH dated AS (SELECT *, datetime::DATE AS day FROM measurements),
steps AS (
    SELECT du_id, day, us - lag(us) OVER (PARTITION BY du_id, day ORDER BY us) AS step
    FROM (SELECT DISTINCT du_id, day, unnest(ts_list) AS us FROM dated)
    WHERE us IS NOT NULL
),
sampling AS (
    SELECT du_id, day, count(*) AS n, count(*) FILTER (step > 15000000) AS long_steps, max(step) AS longest_step_us
    FROM steps
    GROUP BY ALL
)
SELECT du_id, day, count(*) AS n_rows, count(*) FILTER ((weight = len(ts_list)) IS NOT TRUE) AS n_mismatched,
       coalesce(n, 0) AS samples, coalesce(long_steps, 0) AS gaps, longest_step_us
FROM dated LEFT JOIN sampling USING (du_id, day)
GROUP BY ALL
