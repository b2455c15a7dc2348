WITH names AS (
    SELECT regexp_extract(filename, '^SITE1_(\d{8}_\d{6})_RUN(\d{1,9})_', ['time', 'run']) AS parts,
           try_strptime(parts['time'], '%Y%m%d_%H%M%S')::TIMESTAMPTZ AS time
    FROM ledger
),
runs AS (
    SELECT try_cast(parts['run'] AS BIGINT) AS run, date_trunc('minute', min(time)) AS started, count(*) AS files
    FROM names
    WHERE time >= '0001-01-01 00:00:00+00'
    GROUP BY run
),
spans AS (SELECT *, lead(started, 1, 'infinity') OVER (ORDER BY started, run) AS ended FROM runs),
owned AS (
    SELECT *, date_trunc('minute', datetime) AS minute
    FROM spans JOIN measurements ON datetime >= started AND datetime < ended
),
minutes AS (SELECT run, count(DISTINCT du_id) AS devices FROM owned WHERE temperature IS NOT NULL GROUP BY run, minute)
SELECT run, started,
       (SELECT max(datetime) FROM owned WHERE owned.run = spans.run) AS last_tick,
       files,
       (SELECT count(*) FROM owned WHERE owned.run = spans.run) AS n_rows,
       (SELECT count(DISTINCT du_id) FROM owned WHERE owned.run = spans.run) AS n_devices,
       coalesce((SELECT sum(devices) FROM minutes WHERE minutes.run = spans.run), 0)::BIGINT AS device_minutes,
       coalesce((SELECT max(devices) FROM minutes WHERE minutes.run = spans.run), 0) AS peak_devices,
       (SELECT count(*) FROM spectra WHERE datetime >= started AND datetime < ended) AS n_spectra
FROM spans
