SELECT du_id, freq, sum(COLUMNS('^p(\d)') * weight) / nullif(sum(weight), 0) AS "chan_\1"
FROM $explode_spectra
WHERE freq > 0.1 AND datetime BETWEEN '2025-03-27 22:47:30+00' AND '2025-04-03 22:47:30+00'
GROUP BY du_id, freq
