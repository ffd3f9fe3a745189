SELECT snapshot_key,
       try_strptime(regexp_extract(snapshot_key, '(\d{8}_\d{6})\.parquet$', 1), '%Y%m%d_%H%M%S') AS published_at,
       count(*) AS report_rows,
       count(DISTINCT isin) AS instruments,
       count(DISTINCT trade_date) AS trading_days,
       min(trade_date) AS from_date,
       max(trade_date) AS to_date,
       count(*) FILTER (NOT coalesce(isfinite(change_prev_closing_pct), false)) AS unusable_changes
FROM report_archive
GROUP BY snapshot_key
