WITH minutes AS (
    SELECT datetime, du_id, len, count(*)::INTEGER AS weight, list(epoch_us(ts) ORDER BY ts) AS ts_list
    FROM $distinct_samples
    WHERE len > 0
    GROUP BY ALL
),
means AS (SELECT datetime, du_id, len, channel, k, avg(power) AS power FROM $sample_powers GROUP BY ALL)
SELECT datetime, du_id, len,
       list(power ORDER BY k) FILTER (channel = 0) AS powers_0,
       list(power ORDER BY k) FILTER (channel = 1) AS powers_1,
       list(power ORDER BY k) FILTER (channel = 2) AS powers_2,
       list(power ORDER BY k) FILTER (channel = 3) AS powers_3,
       any_value(weight) AS weight, any_value(ts_list) AS ts_list
FROM minutes LEFT JOIN means USING (datetime, du_id, len)
GROUP BY ALL
