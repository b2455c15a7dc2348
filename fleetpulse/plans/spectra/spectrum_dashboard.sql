SELECT du_id, count(freq) AS frequencies,
       max(chan_0) AS peak_0, first(freq ORDER BY chan_0 DESC, freq) FILTER (chan_0 NOT NULL) AS peak_freq_0,
       max(chan_1) AS peak_1, first(freq ORDER BY chan_1 DESC, freq) FILTER (chan_1 NOT NULL) AS peak_freq_1,
       max(chan_2) AS peak_2, first(freq ORDER BY chan_2 DESC, freq) FILTER (chan_2 NOT NULL) AS peak_freq_2,
       max(chan_3) AS peak_3, first(freq ORDER BY chan_3 DESC, freq) FILTER (chan_3 NOT NULL) AS peak_freq_3
FROM $devices_in_range LEFT JOIN $weighted_spectrum USING (du_id)
GROUP BY du_id
