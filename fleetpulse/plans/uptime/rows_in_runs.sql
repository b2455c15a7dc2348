-- Every measurement with its tick number and true uptime. Within a run, ticks and rows advance together.
SELECT *, (epoch_us(datetime) - epoch_us(min(datetime) OVER (PARTITION BY du_id, run))) * 0.000001 AS true_uptime
FROM (
    SELECT *, dense_rank() OVER (ORDER BY datetime) AS tick,
           dense_rank() OVER (ORDER BY datetime) - row_number() OVER (PARTITION BY du_id ORDER BY datetime) AS run
    FROM measurements
)
