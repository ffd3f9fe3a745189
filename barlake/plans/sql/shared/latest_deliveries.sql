-- The latest delivery of each bar that has a full identity.
WITH {{clean_bars}}
SELECT security_id, isin, trade_date, trade_time,
       start_price, max_price, min_price, end_price, traded_volume, received_at
FROM clean_bars
WHERE security_id IS NOT NULL AND trade_date IS NOT NULL AND trade_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY security_id, trade_date, trade_time
    ORDER BY received_at DESC, isin DESC NULLS LAST, start_price DESC NULLS LAST, max_price DESC NULLS LAST,
             min_price DESC NULLS LAST, end_price DESC NULLS LAST, traded_volume DESC NULLS LAST
) = 1
