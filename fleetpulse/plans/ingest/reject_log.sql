-- The wording of a decoding error is not fixed; only its presence is.
WITH followed AS (
    SELECT path, first_seen AS logged_at,
           CASE WHEN polled.status = 'unstable' THEN 'unstable'
                WHEN routed.status = 'notprocessed' THEN 'notprocessed'
                WHEN path IN (SELECT path FROM $judged_deliveries GROUP BY path HAVING NOT bool_or(sound)) THEN 'error'
           END AS verdict
    FROM $route_file_events AS routed JOIN $stable_files AS polled USING (path)
    WHERE routed.status IN ('accepted', 'notprocessed') AND polled.status != 'pending'
)
SELECT path, logged_at, verdict AS status,
       CASE verdict WHEN 'unstable' THEN 'Unstable/timeout' WHEN 'error' THEN 'corrupt' END AS message
FROM followed
WHERE verdict IS NOT NULL
