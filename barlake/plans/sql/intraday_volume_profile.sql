WITH {{timed_bars}},
slots AS (
    SELECT isin, strftime(time_bucket(INTERVAL 30 MINUTES, moment), '%H:%M') AS slot_start,
           sum(traded_volume)::BIGINT AS traded_volume, count(DISTINCT trade_date) AS active_days
    FROM timed_bars
    WHERE traded_volume > 0
    GROUP BY isin, slot_start
)
SELECT *,
       traded_volume / sum(traded_volume) OVER (PARTITION BY isin) AS volume_share,
       sum(traded_volume) OVER (PARTITION BY isin ORDER BY slot_start) / sum(traded_volume) OVER (PARTITION BY isin)
           AS cumulative_share
FROM slots
