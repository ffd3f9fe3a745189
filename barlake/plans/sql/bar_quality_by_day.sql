WITH marked AS (
    SELECT *, price_bars AS whole_row, [start_price, max_price, min_price, end_price] AS prices,
           list_bool_or([price IS NULL OR isnan(price) FOR price IN prices]) AS lacks_price
    FROM price_bars
)
SELECT received_at::DATE AS received_date,
       count(*) AS bars,
       count(*) FILTER (isin IS NULL OR trade_date IS NULL) AS missing_key,
       count(*) FILTER (NOT regexp_full_match(isin, '[A-Z]{2}[A-Z0-9]{9}[0-9]')) AS malformed_isin,
       count(*) FILTER (regexp_full_match(trade_time, '([01][0-9]|2[0-3]):[0-5][0-9]') IS NOT TRUE) AS bad_time,
       count(*) FILTER (lacks_price) AS missing_price,
       count(*) FILTER (list_bool_or([price <= 0 OR isinf(price) FOR price IN prices])) AS bad_price,
       count(*) FILTER (NOT lacks_price AND (start_price < min_price OR end_price < min_price
                                             OR start_price > max_price OR end_price > max_price)) AS bad_range,
       count(*) FILTER (traded_volume IS NULL OR traded_volume < 0) AS bad_volume,
       count(*) FILTER (trade_date < received_at::DATE) AS late_bars,
       count(*) - count(DISTINCT whole_row) AS exact_repeats
FROM marked
GROUP BY received_date
