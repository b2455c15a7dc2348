WITH names AS (
    SELECT filename FROM ledger
    UNION SELECT filename FROM raw_samples
    UNION SELECT string_split(path, '/')[-1] FROM raw_files
),
known AS (
    SELECT numbers[4]::BIGINT AS run, numbers[5]::BIGINT AS station, numbers[7]::BIGINT AS number
    FROM (
        SELECT regexp_extract_all(filename, '\d+') AS numbers
        FROM names
        WHERE regexp_full_match(filename, 'SITE1_\d{8}_\d{6}_RUN\d{1,9}_MD_st\d{1,9}-10s-\d{1,9}\.bin')
    )
)
SELECT run, station, number + 1 AS first_missing,
       lead(number) OVER (PARTITION BY run, station ORDER BY number) - 1 AS last_missing
FROM known
QUALIFY last_missing >= first_missing
