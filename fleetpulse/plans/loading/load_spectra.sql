WITH formed AS (SELECT * FROM $rollup_spectra QUALIFY count(*) OVER (PARTITION BY datetime, du_id) = 1),
winners AS (
    SELECT formed.*
    FROM formed LEFT JOIN spectra USING (datetime, du_id) WHERE formed.weight > coalesce(spectra.weight, 0)
)
SELECT * FROM spectra ANTI JOIN winners USING (datetime, du_id)
UNION ALL
SELECT * FROM winners
