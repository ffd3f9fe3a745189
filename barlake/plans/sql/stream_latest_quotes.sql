WITH {{timed_bars}}
SELECT isin, max(moment) AS quoted_at,
       last(start_price ORDER BY moment, received_at, start_price) AS last_price,
       min(start_price) AS day_low,
       max(start_price) AS day_high,
       coalesce(sum(traded_volume), 0)::BIGINT AS day_volume
FROM timed_bars
WHERE isfinite(start_price) AND start_price > 0
GROUP BY isin, trade_date
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY isin)
