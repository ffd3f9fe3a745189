WITH {{file_bars}},
report_bars AS (SELECT 'only' AS edition, * FROM file_bars WHERE source_date BETWEEN '2022-03-21' AND '2022-03-23'),
{{report}}
SELECT * EXCLUDE (edition) FROM report
