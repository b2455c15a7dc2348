WITH merged AS (
    SELECT datetime, du_id,
           greatest(any_value(old.weight), 0) AS w,
           any_value(old.temperature) AS old_temperature,
           any_value(old.voltage) AS old_voltage,
           coalesce((w * old_temperature + sum(new.temperature)) / (w + count(new.temperature)),
                    avg(new.temperature), old_temperature) AS mean_temperature,
           coalesce((w * old_voltage + sum(new.voltage)) / (w + count(new.voltage)),
                    avg(new.voltage), old_voltage) AS mean_voltage,
           (w + count(*))::INTEGER AS new_weight,
           any_value(uptime) AS kept_uptime,
           list_sort(list_distinct(list_concat(any_value(ts_list), list(epoch_us(ts))))) AS times
    FROM $distinct_samples AS new LEFT JOIN measurements AS old USING (datetime, du_id)
    WHERE list_contains(ts_list, epoch_us(ts)) IS NOT TRUE
    GROUP BY datetime, du_id
)
SELECT * FROM measurements ANTI JOIN merged USING (datetime, du_id)
UNION ALL
SELECT datetime, du_id, mean_temperature, mean_voltage, new_weight, kept_uptime, times FROM merged
