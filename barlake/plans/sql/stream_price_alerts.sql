WITH {{priced_bars}},
{{closes}}
SELECT isin, trade_date, previous_close,
       first(trade_time ORDER BY trade_time NULLS LAST, start_price) AS alert_time,
       first(start_price ORDER BY trade_time NULLS LAST, start_price) AS alert_price,
       count(*) AS breaches
FROM priced_bars JOIN closes USING (isin, trade_date)
WHERE start_price > previous_close * 1.05::DOUBLE OR start_price < previous_close * 0.95::DOUBLE
GROUP BY isin, trade_date, previous_close
