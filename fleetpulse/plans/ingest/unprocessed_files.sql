SELECT *
FROM (SELECT DISTINCT string_split(path, '/')[-1] AS filename, path, modified_at FROM raw_files)
ANTI JOIN ledger USING (filename)
WHERE path = '/data/raw/' || filename AND NOT starts_with(filename, '.')
