WITH {{closes}},
directed AS (
    SELECT *, CASE WHEN closing_price > previous_close THEN 'up'
                   WHEN closing_price < previous_close THEN 'down' END AS direction
    FROM closes
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY isin ORDER BY trade_date)
              - row_number() OVER (PARTITION BY isin, direction ORDER BY trade_date) AS island
    FROM directed
)
SELECT isin, min(trade_date) AS start_date, max(trade_date) AS end_date, direction, count(*)::INTEGER AS streak_days,
       (arg_max(closing_price, trade_date) - arg_min(previous_close, trade_date))
           / arg_min(previous_close, trade_date) * 100 AS change_pct
FROM islands
WHERE direction IS NOT NULL
GROUP BY isin, direction, island
HAVING count(*) >= 3
