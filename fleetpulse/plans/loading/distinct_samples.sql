-- The first row received of every sample, with its minute and the length of its longest trace.
SELECT DISTINCT ON (du_id, ts) *, date_trunc('minute', ts) AS datetime,
       nullif(greatest(len(trace_0), len(trace_1), len(trace_2), len(trace_3)), 0) AS len
FROM raw_samples
WHERE du_id IS NOT NULL AND ts IS NOT NULL
ORDER BY received_at, filename, entry_no
