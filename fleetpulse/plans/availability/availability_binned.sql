SELECT du_id, binned AS uptime_percentage FROM $monthly_gauges
