WITH {{closes}}
SELECT isin, trade_date, closing_price,
       CASE WHEN count(*) OVER last_5 = 5 THEN avg(closing_price) OVER last_5 END AS mean_5,
       CASE WHEN count(*) OVER last_20 = 20 THEN avg(closing_price) OVER last_20 END AS mean_20,
       CASE WHEN count(*) OVER last_20 = 20 THEN min(closing_price) OVER last_20 END AS low_20,
       CASE WHEN count(*) OVER last_20 = 20 THEN max(closing_price) OVER last_20 END AS high_20,
       CASE WHEN count(previous_close) OVER last_20 = 20
            THEN stddev_samp(closing_price / previous_close - 1) OVER last_20 END AS volatility_20
FROM closes
WINDOW last_5 AS (PARTITION BY isin ORDER BY trade_date ROWS 4 PRECEDING),
       last_20 AS (PARTITION BY isin ORDER BY trade_date ROWS 19 PRECEDING)
