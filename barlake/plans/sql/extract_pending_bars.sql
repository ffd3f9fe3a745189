WITH {{file_bars}},
{{pending}}
SELECT * EXCLUDE (source_date, last_modified) FROM file_bars WHERE source_date IN (FROM pending)
