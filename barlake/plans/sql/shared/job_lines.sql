-- The typed lines of all jobs' ledgers.
WITH ledger_lines AS (FROM job_ledgers),
{{typed_ledger}}
FROM typed_ledger
