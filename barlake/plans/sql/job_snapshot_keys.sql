SELECT job_id,
       trg_key
           || list_reduce(string_split(strftime(run_at, 'Y%Y m%m d%d H%H M%M S%S'), ' '),
                          lambda stamp, part: replace(stamp, '%' || part[1], part[2:]),
                          trg_key_date_format)
           || CASE WHEN starts_with(trg_format, '.') THEN '' ELSE '.' END || trg_format AS snapshot_key,
       nullif(regexp_extract(snapshot_key, '\.(csv|parquet)$', 1), '') AS file_format,
       strftime(run_at, '%Y-%m-%d %H:%M:%S') AS ledger_time
FROM job_configs
