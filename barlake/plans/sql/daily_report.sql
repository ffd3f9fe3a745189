WITH {{clean_bars}},
report_bars AS (SELECT 'only' AS edition, * FROM clean_bars),
{{report}}
SELECT * EXCLUDE (edition) FROM report
