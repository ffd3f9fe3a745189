WITH {{clean_bars}},
report_bars AS (SELECT 'only' AS edition, * FROM clean_bars),
{{report}}
SELECT row_number() OVER (ORDER BY isin, trade_date) AS row_no, * EXCLUDE (edition) FROM report
