WITH {{clean_bars}}
SELECT nullif(security_desc, '') AS security_desc, nullif(isin, '') AS isin, trade_date,
       nullif(trade_time, '') AS trade_time, start_price, max_price, min_price, end_price, traded_volume
FROM clean_bars
