SELECT *, false AS is_new FROM frequency_axes
UNION ALL
SELECT len, [k * 500 / len FOR k IN generate_series(0, len // 2)], true
FROM (SELECT DISTINCT greatest(len(trace_0), len(trace_1), len(trace_2), len(trace_3)) AS len FROM raw_samples)
ANTI JOIN frequency_axes USING (len)
WHERE len > 0
