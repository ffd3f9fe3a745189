WITH {{timed_bars}},
hourly AS (
    SELECT *, date_trunc('hour', moment) AS hour_start, received_at <= hour_start + INTERVAL 90 MINUTES AS on_time
    FROM timed_bars
)
SELECT isin, hour_start,
       first(start_price ORDER BY moment, start_price) FILTER (on_time AND start_price IS NOT NULL) AS opening_price,
       last(start_price ORDER BY moment, start_price) FILTER (on_time AND start_price IS NOT NULL) AS closing_price,
       min(min_price) FILTER (on_time) AS minimum_price,
       max(max_price) FILTER (on_time) AS maximum_price,
       coalesce(sum(traded_volume) FILTER (on_time), 0)::BIGINT AS traded_volume,
       count(*) FILTER (on_time) AS bars,
       count(*) FILTER (NOT on_time) AS late_bars
FROM hourly
GROUP BY isin, hour_start
