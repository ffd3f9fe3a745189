-- The due days that the house ledger lacks.
SELECT due::DATE AS source_date
FROM generate_series(DATE '2022-03-22', DATE '2022-06-03', INTERVAL 1 DAY) calendar(due)
WHERE NOT EXISTS (FROM report_ledger WHERE trim(report_ledger.source_date, ' ') = strftime(due, '%Y-%m-%d'))
