-- The jobs that can be planned.
SELECT job_id, meta_key,
       CASE WHEN regexp_full_match(src_file_extract_date, '\d{4}-\d\d-\d\d') AND src_file_extract_date >= '0001'
            THEN try_cast(src_file_extract_date AS DATE) END AS first_date,
       (run_at::DATE - INTERVAL 1 YEAR)::DATE AS horizon_date
FROM job_configs
WHERE meta_key IS NOT NULL AND first_date IS NOT NULL
