WITH {{pending}}
SELECT source_date, (row_number() OVER (ORDER BY source_date))::INTEGER AS date_no,
       min(source_date) OVER () AS earliest_pending
FROM pending
