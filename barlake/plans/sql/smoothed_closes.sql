WITH RECURSIVE {{closes}},
numbered AS (SELECT *, row_number() OVER (PARTITION BY isin ORDER BY trade_date) AS day_no FROM closes),
smoothed(day_no, isin, trade_date, closing_price, ema_12, ema_26, trend_ratio, signal_9) AS (
    SELECT day_no, isin, trade_date, closing_price, closing_price, closing_price, 1::DOUBLE, 1::DOUBLE
    FROM numbered
    WHERE day_no = 1
    UNION ALL
    SELECT today.day_no, today.isin, today.trade_date, today.closing_price,
           2 / 13 * today.closing_price + 11 / 13 * ema_12 AS fast,
           2 / 27 * today.closing_price + 25 / 27 * ema_26 AS slow,
           fast / slow,
           0.2 * fast / slow + 0.8 * signal_9
    FROM smoothed JOIN numbered today ON today.isin = smoothed.isin AND today.day_no = smoothed.day_no + 1
)
SELECT * EXCLUDE (day_no) FROM smoothed
