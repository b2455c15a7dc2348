SELECT * FROM $rollup_readings
