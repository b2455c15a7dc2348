SELECT datetime, du_id,
       if(new.weight IS NULL, old.temperature, new.temperature) AS temperature,
       if(new.weight IS NULL, old.voltage, new.voltage) AS voltage,
       old.weight, old.uptime, old.ts_list, new.weight IS NOT NULL AS updated
FROM measurements AS old LEFT JOIN $rollup_readings AS new USING (datetime, du_id)
