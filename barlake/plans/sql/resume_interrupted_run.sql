WITH {{clean_bars}},
{{pending}},
report_bars AS (SELECT 'only' AS edition, * FROM clean_bars WHERE trade_date >= '2022-03-21'),
{{report}}
SELECT * EXCLUDE (edition), TIMESTAMP '2023-06-03 07:00:00' AS recorded_at
FROM report
WHERE trade_date IN (FROM pending)
