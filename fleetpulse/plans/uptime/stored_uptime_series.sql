SELECT datetime AS dt, du_id::VARCHAR AS du, coalesce(uptime, 0) AS uptime
FROM $presence_grid LEFT JOIN measurements USING (datetime, du_id)
