WITH {{clean_bars}}
SELECT DISTINCT security_id, isin, trade_date, trade_time, start_price, max_price, min_price, end_price, traded_volume
FROM clean_bars
