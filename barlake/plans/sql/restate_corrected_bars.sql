WITH {{clean_bars}},
{{latest_deliveries}},
report_bars AS (
    SELECT 'delivered' AS edition, * FROM clean_bars
    UNION ALL BY NAME
    SELECT 'corrected' AS edition, * FROM latest_deliveries
    UNION ALL BY NAME
    SELECT 'corrected' AS edition, * FROM clean_bars WHERE security_id IS NULL OR trade_time IS NULL
),
{{report}},
delivered AS (SELECT * EXCLUDE (edition) FROM report WHERE edition = 'delivered'),
corrected AS (SELECT * EXCLUDE (edition) FROM report WHERE edition = 'corrected')
SELECT *, 'updated' AS action FROM (FROM corrected EXCEPT FROM delivered)
UNION ALL
SELECT *, 'deleted' FROM delivered ANTI JOIN corrected USING (isin, trade_date)
