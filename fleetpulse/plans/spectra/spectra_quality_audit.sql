SELECT du_id, count(*) AS n_spectra,
       count(*) FILTER (freq IS NULL) AS no_axis,
       count(*) FILTER (weight IS NULL OR weight <= 0) AS bad_weight,
       count(*) FILTER (list_count(channels) < 4) AS null_channel,
       count(*) FILTER (list_bool_or([len(powers) != len(freq) FOR powers IN channels])) AS ragged,
       count(*) FILTER (list_bool_or([list_count(powers) < len(powers) FOR powers IN channels])) AS null_element
FROM (SELECT *, [powers_0, powers_1, powers_2, powers_3] AS channels FROM spectra) LEFT JOIN frequency_axes USING (len)
GROUP BY du_id
