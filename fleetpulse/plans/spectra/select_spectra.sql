SELECT spectra.*, freq
FROM spectra JOIN frequency_axes USING (len)
WHERE datetime BETWEEN '2025-03-27 22:47:30+00' AND '2025-04-03 22:47:30+00'
