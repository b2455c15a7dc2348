WITH merged AS MATERIALIZED (WITH raw_samples AS $ingested_samples FROM $load_measurements),
in_runs AS (
    SELECT *, dense_rank() OVER (ORDER BY datetime) - row_number() OVER own AS run,
           lead(datetime) OVER own AS next_time, max(datetime) OVER () AS clock
    FROM merged
    WINDOW own AS (PARTITION BY du_id ORDER BY datetime)
),
timed AS (
    SELECT *, (epoch_us(datetime) - epoch_us(min(datetime) OVER (PARTITION BY du_id, run))) * 0.000001 AS seconds
    FROM in_runs
)
SELECT du_id, count(*) AS n_rows, count(DISTINCT date_trunc('hour', datetime)) AS active_hours,
       max(datetime) AS last_seen, arg_max(seconds, datetime)::DECIMAL(20, 6) AS uptime,
       sum(seconds)::DECIMAL(30, 6) AS total_uptime,
       arg_max(temperature, datetime) AS temperature, arg_max(voltage, datetime) AS voltage,
       count(*) FILTER (next_time > datetime + INTERVAL 120 SECOND) AS closed_alerts,
       max(clock) > max(datetime) + INTERVAL 120 SECOND AS open_alert
FROM timed
GROUP BY du_id
