WITH {{dated_files}},
{{file_lines}}
SELECT object_key, source_date,
       first(object_key) OVER (PARTITION BY source_date, csv_text ORDER BY last_modified, object_key) AS original_key,
       count(*) OVER (PARTITION BY source_date, csv_text) AS copies,
       strlen(csv_text) AS size_bytes
FROM dated_files
WHERE object_key IN (SELECT object_key FROM file_lines WHERE NOT is_header)
QUALIFY object_key <> original_key
