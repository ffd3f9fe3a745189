WITH {{pending}}
SELECT source_date,
       TIMESTAMP '2023-06-03 06:30:00' AS datetime_of_processing,
       'data_daily_report_1_20230603_063000.parquet' AS snapshot_key,
       count(DISTINCT isin) AS report_rows,
       coalesce(sum(traded_volume), 0)::BIGINT AS traded_volume
FROM pending LEFT JOIN price_bars ON trade_date = source_date AND isin IS NOT NULL
GROUP BY source_date
