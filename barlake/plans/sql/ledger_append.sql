WITH {{pending}}
SELECT nullif(source_date, '') AS source_date, nullif(datetime_of_processing, '') AS datetime_of_processing
FROM report_ledger
UNION ALL
SELECT source_date::VARCHAR, '2023-06-03 06:30:00' FROM pending
