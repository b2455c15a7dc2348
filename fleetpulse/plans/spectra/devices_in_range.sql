SELECT du_id FROM spectra
WHERE datetime BETWEEN '2025-03-27 22:47:30+00' AND '2025-04-03 22:47:30+00'
GROUP BY du_id
ORDER BY du_id
