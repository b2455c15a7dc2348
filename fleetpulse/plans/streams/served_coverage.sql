WITH inside AS (
    SELECT * FROM $absorbed_minutes WHERE datetime BETWEEN '2025-03-27 22:47:30+00' AND '2025-04-03 22:47:30+00'
),
cut AS (
    SELECT du_id, count(*) AS present, max(datetime) AS ended, max(uptime) - min(uptime) AS seconds
    FROM inside
    GROUP BY du_id, started
)
SELECT du_id, count(*) AS runs, count(*) FILTER (ended < (SELECT max(datetime) FROM inside)) AS dropouts,
       sum(present)::BIGINT AS ticks, sum(present) / (SELECT count(DISTINCT datetime) FROM inside) AS tick_share,
       sum(seconds)::DECIMAL(20, 6) AS up_seconds, max(seconds)::DECIMAL(20, 6) AS longest_seconds
FROM cut
GROUP BY du_id
