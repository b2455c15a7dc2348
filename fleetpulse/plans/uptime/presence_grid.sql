WITH cells AS (FROM (SELECT DISTINCT datetime FROM $time_range), (SELECT DISTINCT du_id FROM measurements))
SELECT datetime, du_id, measurements.du_id IS NOT NULL AS is_present
FROM cells LEFT JOIN measurements USING (datetime, du_id)
