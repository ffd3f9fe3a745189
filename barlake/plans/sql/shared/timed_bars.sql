-- Bars with an instrument, a day and a valid time, which make their moment.
WITH {{clean_bars}}
SELECT *, trade_date + try_cast(trade_time || ':00' AS TIME) AS moment
FROM clean_bars
WHERE isin IS NOT NULL AND trade_date IS NOT NULL
  AND regexp_full_match(trade_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
