SELECT 'All' AS time_str, 1::BIGINT AS position
UNION ALL
SELECT strftime(second, '%Y-%m-%d %H:%M:%S'), 1 + row_number() OVER (ORDER BY second DESC)
FROM (
    SELECT DISTINCT date_trunc('second', datetime) AS second FROM spectra
    WHERE datetime BETWEEN '2025-03-27 22:47:30+00' AND '2025-04-03 22:47:30+00'
)
