WITH {{clean_bars}},
periods AS (
    SELECT isin, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
           count(DISTINCT trade_date) AS trading_days,
           first(start_price ORDER BY trade_date, trade_time NULLS LAST, start_price)
               FILTER (start_price IS NOT NULL) AS opening_price,
           last(start_price ORDER BY trade_date, trade_time NULLS LAST, start_price)
               FILTER (start_price IS NOT NULL) AS closing_price,
           min(min_price) AS minimum_price,
           max(max_price) AS maximum_price,
           coalesce(sum(traded_volume), 0)::BIGINT AS traded_volume
    FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM clean_bars)
    WHERE isin IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ALL
),
linked AS (
    SELECT *, lag(closing_price) OVER (PARTITION BY isin, period_kind ORDER BY period_start) AS previous FROM periods
)
SELECT * EXCLUDE (previous),
       CASE WHEN isfinite(previous) AND previous <> 0
            THEN (closing_price - previous) / previous * 100 END AS change_prev_close_pct
FROM linked
