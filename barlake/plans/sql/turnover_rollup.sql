WITH {{priced_bars}},
named AS (
    SELECT * REPLACE (coalesce(currency, 'unknown') AS currency, coalesce(security_type, 'unknown') AS security_type),
           strftime(trade_date, '%Y-%m') AS trade_month
    FROM priced_bars
    WHERE traded_volume > 0
)
SELECT (3 - grouping(named.security_type) - grouping(named.trade_month))::INTEGER AS group_depth,
       currency,
       coalesce(named.security_type, 'all') AS security_type,
       coalesce(named.trade_month, 'all') AS trade_month,
       count(DISTINCT isin) AS instruments,
       count(*) AS bars,
       sum(traded_volume)::BIGINT AS traded_volume,
       sum(start_price * traded_volume) AS turnover
FROM named
GROUP BY currency, ROLLUP (named.security_type, named.trade_month)
