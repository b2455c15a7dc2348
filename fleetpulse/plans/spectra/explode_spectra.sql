SELECT datetime, du_id, idx::INTEGER AS idx, weight, freq[idx] AS freq,
       powers_0[idx] AS p0, powers_1[idx] AS p1, powers_2[idx] AS p2, powers_3[idx] AS p3
FROM (
    SELECT *, unnest(generate_series(1, size)) AS idx
    FROM (
        SELECT *, greatest(len(freq), len(powers_0), len(powers_1), len(powers_2), len(powers_3)) AS size
        FROM spectra JOIN frequency_axes USING (len)
    )
)
