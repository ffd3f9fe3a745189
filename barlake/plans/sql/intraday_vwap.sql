WITH {{timed_bars}}
SELECT DISTINCT ON (isin, moment) isin, trade_date, trade_time,
       (sum(traded_volume) OVER (PARTITION BY isin, moment))::BIGINT AS minute_volume,
       (sum(traded_volume) OVER so_far)::BIGINT AS day_volume,
       sum(start_price * traded_volume) OVER so_far / day_volume AS day_vwap,
       (sum(traded_volume) OVER last_hour)::BIGINT AS hour_volume,
       sum(start_price * traded_volume) OVER last_hour / hour_volume AS hour_vwap
FROM timed_bars
WHERE isfinite(start_price) AND start_price > 0 AND traded_volume > 0
WINDOW so_far AS (PARTITION BY isin, trade_date ORDER BY moment),
       last_hour AS (PARTITION BY isin, trade_date ORDER BY moment RANGE INTERVAL 59 MINUTES PRECEDING)
