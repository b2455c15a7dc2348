-- The wording of an error is not fixed; only its presence is.
SELECT path, modified_at, sha256(content) AS digest, stem, NOT sound AS corrupt,
       CASE WHEN NOT sound THEN 'corrupt' END AS error,
       count(line_no) AS events,
       sum(len([trace FOR trace IN [trace_0, trace_1, trace_2, trace_3] IF len(trace) > 0]))::BIGINT AS waveforms,
       count(DISTINCT du_id) AS devices, min(ts) AS first_ts, max(ts) AS last_ts
FROM $delivered_samples
GROUP BY ALL
