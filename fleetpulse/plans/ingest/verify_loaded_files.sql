WITH samples AS (
    SELECT filename, du_id, epoch_us(ts) AS moment,
           coalesce(bool_or(greatest(len(trace_0), len(trace_1), len(trace_2), len(trace_3)) > 0), false) AS traced
    FROM raw_samples
    WHERE du_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
files AS (
    SELECT filename, count(moment) AS samples, count(*) FILTER (traced) AS waveforms,
           count(moment) - count(measured) AS missing_samples,
           count(*) FILTER (traced AND transformed IS NULL) AS missing_waveforms
    FROM (SELECT DISTINCT filename FROM raw_samples)
    LEFT JOIN samples USING (filename)
    LEFT JOIN (SELECT DISTINCT du_id, unnest(ts_list) AS moment, true AS measured FROM measurements)
        USING (du_id, moment)
    LEFT JOIN (SELECT DISTINCT du_id, unnest(ts_list) AS moment, true AS transformed FROM spectra) USING (du_id, moment)
    GROUP BY filename
)
SELECT files.*,
       CASE WHEN samples > 0 AND missing_samples + missing_waveforms = 0
            THEN if(date_record IS NULL, 'unrecorded', 'verified')
            ELSE if(date_record IS NULL, 'waiting', 'incomplete') END AS status
FROM files LEFT JOIN ledger USING (filename)
