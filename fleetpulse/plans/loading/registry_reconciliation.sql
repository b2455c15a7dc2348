WITH sightings AS (
    SELECT du_id, datetime, 'measurements' AS source FROM measurements
    UNION ALL SELECT du_id, datetime, 'spectra' FROM spectra
    UNION ALL SELECT du_id, ts, 'raw'
    FROM (SELECT DISTINCT ON (filename, entry_no) * FROM raw_samples) WHERE du_id NOT NULL
)
SELECT du_id,
       CASE WHEN count(longitude) = 0 THEN 'unregistered' WHEN count(source) = 0 THEN 'silent'
            ELSE 'reporting' END AS status,
       count(*) FILTER (source = 'measurements') AS n_measurements,
       count(*) FILTER (source = 'spectra') AS n_spectra,
       count(*) FILTER (source = 'raw') AS n_raw,
       max(datetime) AS last_seen
FROM devices FULL JOIN sightings USING (du_id)
GROUP BY ALL
