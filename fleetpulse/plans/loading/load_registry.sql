WITH split AS (SELECT batch_id, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields FROM registry_lines),
lines AS (
    SELECT batch_id, fields,
           CASE WHEN len(fields) = 4
                 AND regexp_full_match(fields[1], '-?\d+(\.\d+)?') AND regexp_full_match(fields[2], '-?\d+(\.\d+)?')
                 AND regexp_full_match(fields[3], '\d{1,18}') AND regexp_full_match(fields[4], '(-?\d+(\.\d+)?)?')
                THEN fields[3]::BIGINT END AS du_id
    FROM split
),
sound AS (
    SELECT lines.* FROM lines LEFT JOIN devices USING (du_id)
    WINDOW batch AS (PARTITION BY batch_id)
    QUALIFY count(DISTINCT du_id) OVER batch = count(*) OVER batch AND count(longitude) OVER batch = 0
)
SELECT *, NULL::BIGINT AS batch_id FROM devices
UNION ALL
SELECT du_id, fields[1]::DOUBLE, fields[2]::DOUBLE, nullif(fields[4], '')::DOUBLE, batch_id
FROM sound
WHERE batch_id NOT IN (SELECT batch_id FROM sound QUALIFY batch_id > min(batch_id) OVER (PARTITION BY du_id))
