-- The rows of ledger_lines with their date and time read strictly; unreadable ones are null.
SELECT * EXCLUDE (source_date, datetime_of_processing),
       CASE WHEN regexp_full_match(source_date, ' *\d{4}-\d\d-\d\d *') AND trim(source_date) >= '0001'
            THEN try_cast(trim(source_date) AS DATE) END AS source_date,
       CASE WHEN regexp_full_match(datetime_of_processing, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                 AND trim(datetime_of_processing) >= '0001'
            THEN try_cast(trim(datetime_of_processing) AS TIMESTAMP) END AS processed_at
FROM ledger_lines
