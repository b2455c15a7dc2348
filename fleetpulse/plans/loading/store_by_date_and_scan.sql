SELECT source, datetime::DATE AS day, du_id, count(*) AS n_rows, sum(weight)::BIGINT AS total_weight,
       coalesce(sum(len(ts_list)), 0)::BIGINT AS listed, min(datetime) AS first_time, max(datetime) AS last_time
FROM (SELECT 'measurements' AS source, * FROM measurements UNION ALL BY NAME SELECT 'spectra' AS source, * FROM spectra)
WHERE datetime BETWEEN '2025-03-27 22:47:30+00' AND '2025-04-03 22:47:30+00'
GROUP BY ALL
