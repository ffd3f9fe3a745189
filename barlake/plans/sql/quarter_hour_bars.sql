WITH {{timed_bars}}
SELECT isin, time_bucket(INTERVAL 15 MINUTES, moment) AS bucket_start,
       first(start_price ORDER BY moment, start_price) FILTER (start_price IS NOT NULL) AS opening_price,
       last(start_price ORDER BY moment, start_price) FILTER (start_price IS NOT NULL) AS closing_price,
       min(min_price) AS minimum_price,
       max(max_price) AS maximum_price,
       coalesce(sum(traded_volume), 0)::BIGINT AS traded_volume,
       count(*) AS bars
FROM timed_bars
GROUP BY isin, bucket_start
