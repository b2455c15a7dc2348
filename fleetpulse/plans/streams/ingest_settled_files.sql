WITH attempts AS (
    SELECT path, filename, modified_at, bool_or(sound) AS any_sound, arg_min(samples, content) FILTER (sound) AS lines,
           lead(modified_at) OVER (PARTITION BY path ORDER BY modified_at) AS next_attempt
    FROM $judged_deliveries
    WHERE path = '/data/raw/' || filename AND NOT starts_with(filename, '.')
    GROUP BY path, filename, modified_at
),
polls AS (
    SELECT path, modified_at, observed_at, max(size) AS size,
           min(observed_at) OVER (PARTITION BY path, modified_at) + INTERVAL 300 SECOND AS deadline
    FROM attempts JOIN listings USING (path)
    WHERE observed_at >= modified_at AND (observed_at < next_attempt OR next_attempt IS NULL)
    GROUP BY path, modified_at, observed_at
),
fourths AS (
    SELECT * FROM polls
    WHERE size IS NOT NULL AND observed_at <= deadline
    WINDOW last_four AS (PARTITION BY path, modified_at ORDER BY observed_at ROWS 3 PRECEDING)
    QUALIFY count(*) OVER last_four = 4 AND min(size) OVER last_four = max(size) OVER last_four
),
alone AS (
    SELECT *, CASE WHEN settled IS NULL AND overdue THEN 'unstable' WHEN settled IS NULL THEN 'pending'
                   WHEN NOT filename GLOB 'SITE*_MD_*-10s-*' THEN 'notprocessed'
                   WHEN any_sound THEN 'loaded' ELSE 'error' END AS verdict
    FROM attempts
    LEFT JOIN (SELECT path, modified_at, min(observed_at) AS settled FROM fourths GROUP BY ALL)
        USING (path, modified_at)
    LEFT JOIN (SELECT path, modified_at, bool_or(observed_at > deadline) AS overdue FROM polls GROUP BY ALL)
        USING (path, modified_at)
),
judged AS (
    SELECT *, CASE WHEN filename IN (SELECT filename FROM ledger)
                     OR modified_at > min(modified_at) FILTER (verdict = 'loaded') OVER (PARTITION BY path)
                   THEN 'skipped' ELSE verdict END AS status
    FROM alone
)
SELECT path, modified_at, status, CASE WHEN status != 'skipped' THEN settled END AS settled_at,
       CASE WHEN status = 'loaded' THEN lines ELSE 0 END AS samples
FROM judged
