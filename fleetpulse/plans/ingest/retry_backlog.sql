WITH failures AS (
    SELECT string_split(string_split(line, ' | ')[2], '/')[-1] AS filename, stamp
    FROM $timed_log_lines
    WHERE log_name IN ('error.log', 'unstable.log') AND stamp IS NOT NULL AND len(string_split(line, ' | ')) >= 3
)
SELECT filename, count(DISTINCT stamp) AS attempts, max(stamp) AS last_failed,
       CASE WHEN filename IN (SELECT filename FROM raw_samples) THEN 'converted'
            WHEN '/data/raw/' || filename IN (SELECT path FROM raw_files) THEN 'waiting'
            ELSE 'lost' END AS status
FROM failures ANTI JOIN ledger USING (filename)
GROUP BY filename
