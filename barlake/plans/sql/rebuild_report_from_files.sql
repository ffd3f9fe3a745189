WITH {{file_bars}},
report_bars AS (SELECT 'only' AS edition, * FROM file_bars),
{{report}}
SELECT * EXCLUDE (edition) FROM report
