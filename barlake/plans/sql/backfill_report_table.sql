WITH {{clean_bars}},
{{pending}},
report_bars AS (
    FROM (SELECT unnest(['before', 'after']) AS edition, * FROM clean_bars)
    WHERE trade_date BETWEEN '2022-03-21' AND '2022-06-03' AND (edition = 'after' OR trade_date NOT IN (FROM pending))
),
{{report}}
SELECT * EXCLUDE (edition),
       CASE WHEN trade_date IN (FROM pending) THEN 'inserted'
            WHEN change_prev_close_pct IS DISTINCT FROM
                 max(change_prev_close_pct) FILTER (edition = 'before') OVER (PARTITION BY isin, trade_date)
                THEN 'updated'
            ELSE 'unchanged' END AS action
FROM report
QUALIFY edition = 'after'
