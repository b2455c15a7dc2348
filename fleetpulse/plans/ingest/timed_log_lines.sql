-- Every log line, with its time if it starts with a real one that prints back the same.
SELECT *, CASE WHEN year(parsed) > 0 AND strftime(parsed, '%Y-%m-%dT%H:%M:%S+00:00 | ') = left(line, 28)
               THEN parsed AT TIME ZONE 'UTC' END AS stamp
FROM (SELECT *, try_strptime(left(line, 19), '%Y-%m-%dT%H:%M:%S') AS parsed FROM watcher_logs)
