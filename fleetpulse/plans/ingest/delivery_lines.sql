-- Every non-blank line of every distinct delivery that is text, and whether it is a sample.
WITH split AS (SELECT *, string_split(try(decode(content)), chr(10)) AS lines FROM (SELECT DISTINCT * FROM raw_files)),
numbered AS (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
parsed AS (
    SELECT *, (CASE WHEN json_valid(line) THEN line END)::JSON AS sample
    FROM numbered
    WHERE NOT regexp_full_match(line, '[ \t\r]*')
)
SELECT path, modified_at, content, line_no, sample,
       coalesce(
           list_bool_and([
               coalesce(json_type(sample -> key), '') IN ('BIGINT', 'UBIGINT')
                   AND try_cast(sample ->> key AS BIGINT) NOT NULL
               FOR key IN ['du_id', 'ts']
           ])
           AND list_bool_and([
               coalesce(json_type(sample -> key), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               FOR key IN ['temperature', 'voltage']
           ])
           AND list_bool_and([
               regexp_full_match(coalesce((sample -> key)::VARCHAR, 'null'), 'null|\[(null|[-+.,0-9eE ])*\]')
               FOR key IN ['trace_0', 'trace_1', 'trace_2', 'trace_3']
           ]),
           false
       ) AS is_sample
FROM parsed
