-- The rounded daily report over report_bars, made separately for each value of their column "edition".
WITH days AS (
    SELECT edition, isin, trade_date,
           first(start_price ORDER BY trade_time NULLS LAST, start_price) FILTER (start_price IS NOT NULL) AS opening,
           last(start_price ORDER BY trade_time NULLS LAST, start_price) FILTER (start_price IS NOT NULL) AS closing,
           min(min_price) AS minimum,
           max(max_price) AS maximum,
           coalesce(sum(traded_volume), 0)::BIGINT AS traded_volume,
           lag(closing) OVER (PARTITION BY edition, isin ORDER BY trade_date) AS previous
    FROM report_bars
    WHERE isin IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY edition, isin, trade_date
)
SELECT edition, isin, trade_date,
       round_even(opening * 100, 0) / 100 + 0.0 AS opening_price,
       round_even(closing * 100, 0) / 100 + 0.0 AS closing_price,
       round_even(minimum * 100, 0) / 100 + 0.0 AS minimum_price,
       round_even(maximum * 100, 0) / 100 + 0.0 AS maximum_price,
       traded_volume,
       CASE WHEN isfinite(previous) AND previous <> 0
            THEN round_even((closing - previous) / previous * 100 * 100, 0) / 100 + 0.0 END AS change_prev_close_pct
FROM days
WHERE trade_date >= DATE '2022-03-22'
