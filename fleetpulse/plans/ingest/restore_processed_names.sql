WITH logged AS (
    SELECT trim(line, E' \t\r\n') AS filename, line FROM watcher_logs WHERE log_name = 'processed' AND filename != ''
)
SELECT filename, count(line) AS log_lines, date_record IS NOT NULL AS in_ledger, date_record
FROM logged FULL JOIN ledger USING (filename)
GROUP BY ALL
