WITH {{jobs}},
{{job_lines}},
days AS (
    SELECT *, meta_key IN (SELECT meta_key FROM job_ledgers) AS has_ledger,
           unnest(generate_series(first_date - 1, horizon_date, INTERVAL 1 DAY))::DATE AS source_date
    FROM jobs
)
SELECT job_id, source_date, CASE WHEN has_ledger THEN 'incremental' ELSE 'bootstrap' END AS run_kind
FROM days ANTI JOIN job_lines USING (meta_key, source_date)
WHERE CASE WHEN has_ledger THEN source_date >= first_date ELSE source_date <= first_date + 1 END
