WITH {{closes}},
changes AS (SELECT *, (closing_price - previous_close) / previous_close * 100 AS change_pct FROM closes)
SELECT trade_date, CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY trade_date, change_pct > 0 ORDER BY abs(change_pct) DESC, isin))::INTEGER
           AS place,
       isin, closing_price, previous_close, change_pct
FROM changes
WHERE change_pct <> 0
QUALIFY place <= 10
