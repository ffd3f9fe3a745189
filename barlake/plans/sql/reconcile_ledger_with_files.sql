WITH {{dated_files}},
{{processed_days}}
SELECT source_date,
       count(object_key) AS files,
       coalesce(processed_days.ledger_entries, 0) AS ledger_entries,
       last_processed,
       count(*) FILTER (last_modified > last_processed) AS late_files,
       CASE WHEN processed_days.ledger_entries IS NULL THEN 'unprocessed'
            WHEN files = 0 THEN 'no_files'
            WHEN last_processed IS NULL THEN 'time_unknown'
            WHEN late_files > 0 THEN 'stale'
            ELSE 'done' END AS status
FROM dated_files FULL JOIN processed_days USING (source_date)
GROUP BY source_date, processed_days.ledger_entries, last_processed
