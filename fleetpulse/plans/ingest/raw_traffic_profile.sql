WITH minutes AS (
    SELECT du_id, datetime, count(*) AS n,
           count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS over_hour,
           count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS over_day
    FROM $distinct_samples
    GROUP BY ALL
)
SELECT du_id, n_rows, sum(n)::BIGINT AS samples, sum(n) / sum(sum(n)) OVER () AS share,
       max(n) AS peak_samples, first(datetime ORDER BY n DESC, datetime) AS peak_minute,
       sum(over_hour)::BIGINT AS late_hour, sum(over_day)::BIGINT AS late_day
FROM minutes JOIN (SELECT du_id, count(ts) AS n_rows FROM raw_samples GROUP BY du_id) USING (du_id)
GROUP BY du_id, n_rows
