SELECT longitude, latitude, du_id FROM devices
