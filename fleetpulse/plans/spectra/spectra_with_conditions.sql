WITH levels AS (
    SELECT datetime, du_id, avg(COLUMNS('^p(\d)')) AS "level_\1"
    FROM (SELECT datetime, du_id FROM spectra)
    LEFT JOIN (SELECT * FROM $explode_spectra WHERE freq > 0.1) USING (datetime, du_id)
    GROUP BY datetime, du_id
)
SELECT levels.*, t.temperature, t.datetime AS temperature_at, v.voltage, v.datetime AS voltage_at
FROM levels
ASOF LEFT JOIN (FROM measurements WHERE temperature NOT NULL) AS t
    ON levels.du_id = t.du_id AND levels.datetime >= t.datetime
ASOF LEFT JOIN (FROM measurements WHERE voltage NOT NULL) AS v
    ON levels.du_id = v.du_id AND levels.datetime >= v.datetime
