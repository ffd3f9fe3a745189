WITH {{file_lines}},
places AS (
    SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1)::INTEGER AS column_no
    FROM file_lines
    WHERE is_header OR NOT misshapen
),
entries AS (SELECT *, CASE WHEN NOT is_header THEN cells[column_no] END AS cell FROM places)
SELECT object_key, column_no, column_name,
       CASE WHEN count(*) = 1 THEN 'string'
            WHEN count(*) - 1 = count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?\d+'))
                THEN 'bigint'
            WHEN coalesce(bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')), true)
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count,
       count(*) - 1 - count(cell) AS null_count
FROM entries
GROUP BY object_key, column_no, column_name
