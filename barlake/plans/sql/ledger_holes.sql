WITH {{job_lines}}
SELECT meta_key, source_date + 1 AS hole_start,
       lead(source_date) OVER (PARTITION BY meta_key ORDER BY source_date) - 1 AS hole_end,
       (hole_end - source_date)::INTEGER AS missing_days
FROM job_lines
WHERE source_date IS NOT NULL
QUALIFY missing_days > 0
