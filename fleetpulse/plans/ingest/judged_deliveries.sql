-- Every distinct delivery with its name, its number of lines and whether it is sound.
SELECT path, string_split(path, '/')[-1] AS filename, modified_at, content,
       count(line_no) AS samples, coalesce(bool_and(is_sample), false) AS sound
FROM (SELECT DISTINCT * FROM raw_files) LEFT JOIN $delivery_lines USING (path, modified_at, content)
GROUP BY path, modified_at, content
