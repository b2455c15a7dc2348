WITH lines AS (
    SELECT log_name, line, stamp, substr(rtrim(line, E' \t\r'), 29) AS rest, count(*) AS n
    FROM $timed_log_lines
    WHERE log_name IN ('notprocessed', 'error.log', 'unstable.log') AND rtrim(line, E' \t\r') != ''
    GROUP BY ALL
),
cut AS (
    SELECT *, nullif(strpos(rest, ' | ERROR: '), 0) AS mark,
           CASE WHEN log_name = 'notprocessed' THEN rest
                WHEN log_name = 'error.log' THEN left(rest, mark - 1)
                WHEN suffix(rest, ' | Unstable/timeout') THEN left(rest, -19) END AS subject,
           CASE log_name WHEN 'error.log' THEN substr(rest, mark + 10) WHEN 'unstable.log' THEN 'Unstable/timeout' END
               AS remark
    FROM lines
)
SELECT log_name, line, n,
       stamp IS NOT NULL AND coalesce(subject, '') != '' AND remark IS DISTINCT FROM '' AS well_formed,
       CASE WHEN well_formed THEN stamp END AS logged_at,
       CASE WHEN well_formed THEN subject END AS path,
       CASE WHEN well_formed THEN remark END AS message
FROM cut
