WITH {{clean_bars}},
report_bars AS (
    SELECT 'start' AS edition, * FROM clean_bars
    UNION ALL
    SELECT 'end', * REPLACE (end_price AS start_price) FROM clean_bars
),
{{report}}
SELECT isin, trade_date,
       by_start.opening_price AS opening_price_eur,
       by_end.closing_price AS closing_price_eur,
       by_end.minimum_price AS minimum_price_eur,
       by_end.maximum_price AS maximum_price_eur,
       by_end.traded_volume AS daily_traded_volume,
       by_end.change_prev_close_pct AS change_prev_closing_pct
FROM report by_start JOIN report by_end USING (isin, trade_date)
WHERE by_start.edition = 'start' AND by_end.edition = 'end'
