WITH keyed AS (SELECT * FROM raw_samples WHERE du_id IS NOT NULL AND ts IS NOT NULL)
SELECT 'null_du_id' AS rule, filename AS offender, count(*) AS n FROM raw_samples WHERE du_id IS NULL GROUP BY ALL
UNION ALL
SELECT 'null_ts', filename, count(*) FROM raw_samples WHERE ts IS NULL GROUP BY ALL
UNION ALL
SELECT 'duplicate_key', du_id || '|' || epoch_us(ts), count(*) AS n FROM keyed GROUP BY ALL HAVING n > 1
UNION ALL
SELECT 'conflicting_values', du_id || '|' || epoch_us(ts), count(DISTINCT [temperature, voltage]) AS n
FROM keyed GROUP BY ALL HAVING n > 1
UNION ALL
SELECT 'mixed_len', du_id || '|' || epoch_us(date_trunc('minute', ts)),
       count(DISTINCT nullif(greatest(len(trace_0), len(trace_1), len(trace_2), len(trace_3)), 0)) AS n
FROM keyed GROUP BY ALL HAVING n > 1
