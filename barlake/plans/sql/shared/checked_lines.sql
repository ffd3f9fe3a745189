-- The lines after the headers of the dated files: their bar fields as text, and why they are rejected.
WITH {{file_lines}},
{{dated_files}}
SELECT source_date, last_modified, object_key, line_no, line_text,
       cells[list_position(header, 'ISIN')] AS isin,
       cells[list_position(header, 'Date')] AS trade_date,
       cells[list_position(header, 'Time')] AS trade_time,
       cells[list_position(header, 'StartPrice')] AS start_price,
       cells[list_position(header, 'MaxPrice')] AS max_price,
       cells[list_position(header, 'MinPrice')] AS min_price,
       cells[list_position(header, 'EndPrice')] AS end_price,
       cells[list_position(header, 'TradedVolume')] AS traded_volume,
       CASE WHEN misshapen THEN 'bad_shape'
            WHEN trade_date <> left(object_key, 10) THEN 'wrong_date'
            WHEN NOT list_bool_and([regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                    FOR price IN [start_price, max_price, min_price, end_price]]) THEN 'bad_price'
            WHEN NOT regexp_full_match(traded_volume, '[+-]?\d+')
                 OR (traded_volume IS NOT NULL AND try_cast(traded_volume AS BIGINT) IS NULL)
                THEN 'bad_volume'
       END AS reason
FROM file_lines JOIN dated_files USING (object_key)
WHERE NOT is_header
