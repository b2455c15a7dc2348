-- Every position of every spectrum that has an axis, one row per channel.
SELECT datetime, du_id, idx, freq, unnest([0, 1, 2, 3]) AS channel, unnest([p0, p1, p2, p3]) AS value
FROM $explode_spectra
