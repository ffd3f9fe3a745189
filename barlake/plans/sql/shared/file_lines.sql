-- Every non-empty line of the source files, with its values and its file's header.
WITH split AS (
    SELECT object_key, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM source_files
),
numbered AS (
    SELECT object_key, unnest(texts) AS line_text, generate_subscripts(texts, 1) AS line_no FROM split
),
fielded AS (
    SELECT *,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM numbered
    WHERE line_text <> ''
)
SELECT object_key, line_no, line_text,
       first(fields) OVER whole_file AS header,
       line_no = first(line_no) OVER whole_file AS is_header,
       len(fields) > len(header)
           OR NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*)?)*') AS misshapen,
       [CASE WHEN field NOT IN ('', 'NA', 'NaN', 'null') THEN field END FOR field IN fields] AS cells
FROM fielded
WINDOW whole_file AS (PARTITION BY object_key ORDER BY line_no)
