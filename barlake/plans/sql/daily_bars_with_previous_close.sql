WITH {{clean_bars}}
SELECT isin, trade_date,
       first(start_price ORDER BY trade_time NULLS LAST, start_price) FILTER (start_price IS NOT NULL) AS opening_price,
       last(start_price ORDER BY trade_time NULLS LAST, start_price) FILTER (start_price IS NOT NULL) AS closing_price,
       min(min_price) AS minimum_price,
       max(max_price) AS maximum_price,
       coalesce(sum(traded_volume), 0)::BIGINT AS traded_volume,
       count(*) AS bars,
       lag(trade_date) OVER history AS previous_date,
       lag(closing_price) OVER history AS previous_close
FROM clean_bars
WHERE isin IS NOT NULL AND trade_date IS NOT NULL
GROUP BY isin, trade_date
WINDOW history AS (PARTITION BY isin ORDER BY trade_date)
