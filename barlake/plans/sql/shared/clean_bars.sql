-- All bars, with NaN prices as nulls.
SELECT * REPLACE (
    if(isnan(start_price), NULL, start_price) AS start_price,
    if(isnan(max_price), NULL, max_price) AS max_price,
    if(isnan(min_price), NULL, min_price) AS min_price,
    if(isnan(end_price), NULL, end_price) AS end_price
)
FROM price_bars
