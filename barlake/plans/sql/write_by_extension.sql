SELECT target_key, file_format IS NOT NULL AS written, file_format,
       CASE WHEN written THEN (SELECT count(*) FROM report_archive) END AS rows_read,
       CASE WHEN written THEN (SELECT coalesce(sum(daily_traded_volume), 0)::BIGINT FROM report_archive) END
           AS total_volume
FROM (VALUES ('report.csv', 'csv'), ('report.parquet', 'parquet'), ('report.csv.parquet', 'parquet'),
             ('report.CSV', NULL), ('report.json', NULL), ('report', NULL)) targets(target_key, file_format)
