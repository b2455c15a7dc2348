WITH means AS (
    SELECT du_id, len, channel, idx, freq, avg(value) AS power
    FROM $channel_points
    JOIN (SELECT datetime, du_id, len, len(freq) AS size FROM spectra JOIN frequency_axes USING (len))
        USING (datetime, du_id)
    WHERE idx <= size
    GROUP BY ALL
)
SELECT means.*, power / greatest(below, above) AS ratio
FROM means
JOIN (SELECT du_id, len, channel, idx + 1 AS idx, power AS below FROM means) USING (du_id, len, channel, idx)
JOIN (SELECT du_id, len, channel, idx - 1 AS idx, power AS above FROM means) USING (du_id, len, channel, idx)
WHERE freq > 0.1 AND below > 0 AND above > 0 AND power > 3 * greatest(below, above)
