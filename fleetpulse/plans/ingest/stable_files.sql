WITH polls AS (
    SELECT path, observed_at, max(size) AS size,
           min(observed_at) OVER (PARTITION BY path) + INTERVAL 300 SECOND AS deadline
    FROM listings
    GROUP BY path, observed_at
),
fourths AS (
    SELECT * FROM polls
    WHERE size IS NOT NULL AND observed_at <= deadline
    WINDOW last_four AS (PARTITION BY path ORDER BY observed_at ROWS 3 PRECEDING)
    QUALIFY count(*) OVER last_four = 4 AND min(size) OVER last_four = max(size) OVER last_four
)
SELECT path,
       CASE WHEN settled IS NOT NULL THEN 'stable' WHEN overdue IS NOT NULL THEN 'unstable'
            ELSE 'pending' END AS status,
       coalesce(settled, overdue) AS decided_at, size
FROM (SELECT path, min(deadline) FILTER (observed_at > deadline) AS overdue FROM polls GROUP BY path)
LEFT JOIN (
    SELECT path, min(observed_at) AS settled, arg_min(size, observed_at) AS size FROM fourths GROUP BY path
) USING (path)
