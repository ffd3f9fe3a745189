-- The accepted lines of the dated files, typed.
WITH {{checked_lines}}
SELECT source_date, last_modified, object_key, isin, try_cast(trade_date AS DATE) AS trade_date, trade_time,
       try_cast(start_price AS DOUBLE) AS start_price,
       try_cast(max_price AS DOUBLE) AS max_price,
       try_cast(min_price AS DOUBLE) AS min_price,
       try_cast(end_price AS DOUBLE) AS end_price,
       try_cast(traded_volume AS BIGINT) AS traded_volume
FROM checked_lines
WHERE reason IS NULL
