WITH {{clean_bars}}
SELECT row_number() OVER (ORDER BY trade_date NULLS LAST, trade_time NULLS LAST, isin NULLS LAST,
                                   start_price NULLS LAST, traded_volume NULLS LAST) AS row_no,
       trade_date, trade_time, isin, start_price, traded_volume
FROM clean_bars
