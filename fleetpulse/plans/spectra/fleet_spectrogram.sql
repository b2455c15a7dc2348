SELECT date_trunc('hour', datetime) AS time, freq, count(DISTINCT du_id) AS n_devices,
       sum(COLUMNS('^p(\d)') * weight) / nullif(sum(weight), 0) AS "chan_\1"
FROM $explode_spectra
WHERE freq > 0.1
GROUP BY time, freq
