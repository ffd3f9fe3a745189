WITH {{priced_bars}},
{{lineages}},
days AS (
    SELECT current_isin, trade_date, isin,
           last(start_price ORDER BY trade_time NULLS LAST, start_price) AS closing_price
    FROM priced_bars JOIN lineages USING (isin)
    GROUP BY current_isin, trade_date, isin
    QUALIFY row_number() OVER (PARTITION BY current_isin, trade_date ORDER BY count(*) DESC, isin DESC) = 1
)
SELECT *, lag(isin) OVER history AS previous_isin,
       (closing_price - lag(closing_price) OVER history) / lag(closing_price) OVER history * 100
           AS change_prev_close_pct
FROM days
WINDOW history AS (PARTITION BY current_isin ORDER BY trade_date)
