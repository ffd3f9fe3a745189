WITH {{closes}},
{{daily_returns}}
SELECT trade_date,
       count(*) FILTER (closing_price > previous_close) AS advancers,
       count(*) FILTER (closing_price < previous_close) AS decliners,
       count(*) FILTER (closing_price = previous_close) AS unchanged,
       count(*) FILTER (previous_close IS NULL) AS newcomers,
       (sum(advancers - decliners) OVER so_far)::BIGINT AS advance_decline_line,
       100 * product(1 + coalesce(avg(daily_return), 0)) OVER so_far AS index_level
FROM closes LEFT JOIN daily_returns USING (isin, trade_date)
GROUP BY trade_date
WINDOW so_far AS (ORDER BY trade_date)
