SELECT datetime::DATE AS day, du_id, freq, sum(weight)::BIGINT AS total_weight,
       sum(COLUMNS('^p(\d)') * weight) / nullif(sum(weight), 0) AS "chan_\1"
FROM $explode_spectra
WHERE freq > 0.1
GROUP BY day, du_id, freq
