-- Bars with an instrument, a day and a finite positive start price.
SELECT *
FROM price_bars
WHERE isin IS NOT NULL AND trade_date IS NOT NULL AND isfinite(start_price) AND start_price > 0
