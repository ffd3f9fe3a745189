WITH {{clean_bars}},
days AS (
    SELECT isin, trade_date,
           first(start_price ORDER BY trade_time NULLS LAST, start_price) AS opening_price,
           last(start_price ORDER BY trade_time NULLS LAST, start_price) AS closing_price
    FROM clean_bars
    WHERE start_price IS NOT NULL
    GROUP BY isin, trade_date
)
SELECT isin, trade_date, trade_time, start_price, opening_price, closing_price
FROM clean_bars LEFT JOIN days USING (isin, trade_date)
