WITH {{daily_returns}},
paired AS (SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market_return FROM daily_returns),
fitted AS (
    SELECT isin, count(*) AS return_days,
           count(DISTINCT daily_return) > 1 AND count(DISTINCT market_return) > 1 AS both_vary,
           CASE WHEN both_vary THEN regr_slope(daily_return, market_return) END AS beta,
           CASE WHEN both_vary THEN corr(daily_return, market_return) END AS correlation
    FROM paired
    GROUP BY isin
)
SELECT * EXCLUDE (both_vary) FROM fitted WHERE return_days >= 20
