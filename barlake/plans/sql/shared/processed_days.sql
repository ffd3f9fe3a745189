-- The dates in the house ledger.
WITH ledger_lines AS (FROM report_ledger),
{{typed_ledger}}
SELECT source_date, count(*) AS ledger_entries, max(processed_at) AS last_processed
FROM typed_ledger
WHERE source_date IS NOT NULL
GROUP BY source_date
