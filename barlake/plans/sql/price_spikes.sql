WITH usable AS (FROM price_bars WHERE isfinite(start_price)),
days AS (
    SELECT isin, trade_date,
           list(start_price ORDER BY start_price) AS prices,
           (prices[(count(*) + 1) // 2] + prices[count(*) // 2 + 1]) / 2 AS day_median,
           first(start_price ORDER BY trade_time NULLS LAST, start_price) AS opening,
           last(start_price ORDER BY trade_time NULLS LAST, start_price) AS closing
    FROM usable
    GROUP BY isin, trade_date
    HAVING count(*) >= 5
)
SELECT isin, trade_date, trade_time, start_price, day_median,
       start_price = opening AS sets_open, start_price = closing AS sets_close
FROM usable JOIN days USING (isin, trade_date)
WHERE day_median > 0 AND (start_price > day_median * 2 OR start_price < day_median / 2)
