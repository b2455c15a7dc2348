-- The great-circle distance between every two registered devices.
SELECT a.du_id, b.du_id AS other,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
       ))) AS metres
FROM devices AS a JOIN devices AS b ON a.du_id != b.du_id
