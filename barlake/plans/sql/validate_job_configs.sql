SELECT job_id,
       coalesce(regexp_full_match(src_file_extract_date, '\d{4}-\d\d-\d\d') AND src_file_extract_date >= '0001'
                AND try_cast(src_file_extract_date AS DATE) IS NOT NULL, false) AS first_date_ok,
       coalesce(src_columns @> ['ISIN', 'Date', 'Time', 'StartPrice', 'MaxPrice', 'MinPrice', 'TradedVolume'],
                false) AS columns_ok,
       coalesce(trg_key <> '' AND contains(trg_key_date_format, '%Y') AND contains(trg_key_date_format, '%m')
                AND contains(trg_key_date_format, '%d'), false) AS target_ok,
       coalesce(trg_format IN ('csv', 'parquet', '.csv', '.parquet'), false) AS format_ok,
       coalesce(meta_key <> '' AND count(*) OVER (PARTITION BY meta_key) = 1, false) AS ledger_ok,
       first_date_ok AND columns_ok AND target_ok AND format_ok AND ledger_ok AS runnable
FROM job_configs
