-- Returns between successive closes, clipped to a fifth either way.
WITH {{closes}}
SELECT isin, trade_date, greatest(-0.2, least(0.2, closing_price / previous_close - 1)) AS daily_return
FROM closes
WHERE previous_close IS NOT NULL
