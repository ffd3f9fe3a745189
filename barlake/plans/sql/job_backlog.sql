WITH {{jobs}},
{{job_lines}},
due AS (
    SELECT job_id, meta_key, unnest(generate_series(first_date, horizon_date, INTERVAL 1 DAY))::DATE AS source_date
    FROM jobs
),
open_days AS (FROM due ANTI JOIN job_lines USING (meta_key, source_date))
SELECT job_id, first_date, horizon_date,
       greatest(horizon_date - first_date + 1, 0)::INTEGER AS days_due,
       (days_due - count(source_date))::INTEGER AS days_done,
       count(source_date)::INTEGER AS days_pending,
       min(source_date) AS earliest_pending,
       (horizon_date - earliest_pending)::INTEGER AS days_behind
FROM jobs LEFT JOIN open_days USING (job_id)
GROUP BY job_id, first_date, horizon_date
