WITH RECURSIVE seen AS (SELECT DISTINCT date_trunc('hour', datetime) AS time, du_id FROM measurements),
down AS (SELECT time, du_id FROM (SELECT DISTINCT time FROM seen), devices EXCEPT FROM seen),
links AS (
    SELECT time, pairs.du_id, other
    FROM $device_distances AS pairs JOIN down ON down.du_id = pairs.other
    WHERE metres <= 1000
),
reached (time, du_id, member) AS (
    SELECT time, du_id, du_id FROM down
    UNION
    SELECT reached.time, reached.du_id, other
    FROM reached JOIN links ON links.time = reached.time AND links.du_id = reached.member
)
SELECT time, du_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
