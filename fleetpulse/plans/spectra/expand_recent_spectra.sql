SELECT * FROM $indexed_points WHERE datetime >= '2025-03-03 22:47:30+00'
