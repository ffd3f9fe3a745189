WITH {{winning_rows}},
linked AS (
    SELECT *, lag(trade_date) OVER history AS previous_date, lag(closing_price_eur) OVER history AS previous
    FROM winning_rows
    WINDOW history AS (PARTITION BY isin ORDER BY trade_date)
)
SELECT isin, trade_date, snapshot_key, previous_date, change_prev_closing_pct AS archived_change,
       CASE WHEN isfinite(closing_price_eur) AND isfinite(previous) AND previous <> 0
            THEN round_even((closing_price_eur - previous) / previous * 100 * 100, 0) / 100 + 0.0 END AS repaired_change
FROM linked
WHERE previous_date IS NOT NULL
  AND (isinf(change_prev_closing_pct) OR NOT EXISTS (
      FROM report_archive own
      WHERE own.snapshot_key = linked.snapshot_key AND own.isin = linked.isin AND own.trade_date = linked.previous_date
  ))
