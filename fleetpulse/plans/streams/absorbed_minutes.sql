-- The measurements with the waiting samples merged in, each with the start of its run and its true uptime.
SELECT * REPLACE (((epoch_us(datetime) - epoch_us(started)) * 0.000001)::DECIMAL(20, 6) AS uptime)
FROM (
    SELECT * EXCLUDE (run), min(datetime) OVER (PARTITION BY du_id, run) AS started
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY datetime) - row_number() OVER (PARTITION BY du_id ORDER BY datetime) AS run
        FROM $load_measurements
    )
)
