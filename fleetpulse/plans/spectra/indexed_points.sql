-- Three channels of every spectrum that has an axis, as far as channel 0 reaches.
SELECT datetime, du_id, idx, freq AS frequency, p0 AS chan_x, p1 AS chan_y, p2 AS chan_z
FROM $explode_spectra JOIN spectra USING (datetime, du_id)
WHERE idx <= len(powers_0)
