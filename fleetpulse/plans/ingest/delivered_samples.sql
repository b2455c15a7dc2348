-- The typed samples of the sound deliveries, and one empty row for each corrupt one.
SELECT path, filename, modified_at, content, sound,
       CASE WHEN contains(ltrim(filename, '.'), '.') THEN left(filename, -strpos(reverse(filename), '.'))
            ELSE filename END
           AS stem,
       line_no,
       (sample ->> 'du_id')::BIGINT AS du_id,
       make_timestamptz((sample ->> 'ts')::BIGINT) AS ts,
       (sample ->> 'temperature')::DOUBLE AS temperature,
       (sample ->> 'voltage')::DOUBLE AS voltage,
       (sample -> 'trace_0')::DOUBLE[] AS trace_0,
       (sample -> 'trace_1')::DOUBLE[] AS trace_1,
       (sample -> 'trace_2')::DOUBLE[] AS trace_2,
       (sample -> 'trace_3')::DOUBLE[] AS trace_3
FROM $judged_deliveries
LEFT JOIN (SELECT *, true AS sound FROM $delivery_lines WHERE is_sample) USING (path, modified_at, content, sound)
