WITH {{job_lines}}
SELECT *,
       CASE WHEN source_date IS NULL THEN 'bad_date' WHEN processed_at IS NULL THEN 'bad_time' ELSE 'ok' END AS status
FROM job_lines
