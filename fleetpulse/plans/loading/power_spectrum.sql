SELECT du_id, ts, len,
       list(power ORDER BY k) FILTER (channel = 0) AS powers_0,
       list(power ORDER BY k) FILTER (channel = 1) AS powers_1,
       list(power ORDER BY k) FILTER (channel = 2) AS powers_2,
       list(power ORDER BY k) FILTER (channel = 3) AS powers_3
FROM (SELECT du_id, ts, len FROM $distinct_samples WHERE len > 0) LEFT JOIN $sample_powers USING (du_id, ts, len)
GROUP BY ALL
