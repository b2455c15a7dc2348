WITH arrived AS MATERIALIZED (
    WITH raw_samples AS $ingested_samples SELECT * EXCLUDE (datetime, len) FROM $distinct_samples
),
loaded AS (WITH raw_samples AS (FROM arrived) FROM $load_spectra),
axes AS (WITH raw_samples AS (FROM arrived) FROM $extend_frequency_axes),
points AS (
    SELECT *, generate_subscripts(powers_0, 1) AS idx
    FROM loaded JOIN axes USING (len)
    WHERE datetime BETWEEN '2025-03-01 00:00:00+00' AND '2025-04-04 22:47:30+00'
)
SELECT du_id, CASE WHEN datetime >= '2025-03-04 22:47:30+00' THEN 'recent' ELSE 'old' END AS tier,
       freq[idx] AS frequency, count(*) AS n_points,
       avg(powers_0[idx]) AS chan_x, avg(powers_1[idx]) AS chan_y, avg(powers_2[idx]) AS chan_z
FROM points
WHERE frequency > 0.1
GROUP BY ALL
