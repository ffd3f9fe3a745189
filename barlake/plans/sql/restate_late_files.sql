WITH {{file_bars}},
{{processed_days}},
report_bars AS (
    FROM (SELECT unnest(['before', 'after']) AS edition, * FROM file_bars JOIN processed_days USING (source_date))
    WHERE edition = 'after' OR last_processed IS NULL OR last_modified <= last_processed
),
{{report}},
earlier AS (SELECT * EXCLUDE (edition) FROM report WHERE edition = 'before'),
changed AS (SELECT * EXCLUDE (edition) FROM report WHERE edition = 'after' EXCEPT FROM earlier)
SELECT changed.*, CASE WHEN earlier.isin IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM changed LEFT JOIN earlier USING (isin, trade_date)
