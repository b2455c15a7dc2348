SELECT du_id, effective AS uptime_percentage FROM $monthly_gauges
