WITH {{job_lines}}
SELECT meta_key, source_date, count(*) AS entries,
       min(processed_at) AS first_processed,
       max(processed_at) AS last_processed,
       (first_processed::DATE - source_date)::INTEGER AS days_waited
FROM job_lines
WHERE source_date IS NOT NULL
GROUP BY meta_key, source_date
