WITH {{file_bars}},
runs(run_no, stamp, from_date, to_date) AS (
    VALUES (1, '20230327_060000', DATE '2022-03-21', DATE '2022-03-23'),
           (2, '20230327_070000', DATE '2022-03-24', DATE '2022-03-27'),
           (3, '20230327_080000', NULL, NULL),
           (4, '20230415_060000', DATE '2022-03-28', DATE '2022-04-15'),
           (5, '20230418_060000', DATE '2022-04-16', DATE '2022-04-18'),
           (6, '20230603_060000', DATE '2022-04-19', DATE '2022-06-03')
),
days AS (
    SELECT isin, trade_date, sum(traded_volume) AS volume
    FROM file_bars
    WHERE isin IS NOT NULL AND trade_date >= '2022-03-22'
    GROUP BY ALL
)
SELECT run_no, coalesce(to_date - from_date + 1, 0) AS dates_recorded, from_date, to_date,
       count(isin) AS report_rows,
       coalesce(sum(volume), 0)::BIGINT AS traded_volume,
       CASE WHEN report_rows > 0 THEN 'data_daily_report_1_' || stamp || '.parquet' END AS snapshot_key
FROM runs LEFT JOIN days ON trade_date BETWEEN from_date AND to_date
GROUP BY run_no, stamp, from_date, to_date
