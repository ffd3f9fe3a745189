-- Each instrument's daily closes, with the close before.
WITH {{priced_bars}}
SELECT isin, trade_date,
       last(start_price ORDER BY trade_time NULLS LAST, start_price) AS closing_price,
       lag(closing_price) OVER (PARTITION BY isin ORDER BY trade_date) AS previous_close
FROM priced_bars
GROUP BY isin, trade_date
