WITH announced AS (
    SELECT src_path AS path, seen_at FROM file_events WHERE event_type = 'created' AND NOT is_directory
    UNION
    SELECT dest_path, seen_at FROM file_events WHERE event_type = 'moved' AND NOT is_directory AND dest_path NOT NULL
)
SELECT path, string_split(path, '/')[-1] AS filename, min(seen_at) AS first_seen, count(*) AS arrivals,
       CASE WHEN path != '/data/raw/' || filename THEN 'elsewhere'
            WHEN starts_with(filename, '.') THEN 'hidden'
            WHEN path IN (SELECT '/data/raw/' || ledger.filename FROM ledger) THEN 'skipped'
            WHEN NOT filename GLOB 'SITE*_MD_*-10s-*' THEN 'notprocessed'
            ELSE 'accepted' END AS status
FROM announced
GROUP BY path
