-- The wording of an error is not fixed; only its presence is.
SELECT * EXCLUDE (filename, content, sound), NOT sound AS corrupt, CASE WHEN NOT sound THEN 'corrupt' END AS error
FROM $delivered_samples
