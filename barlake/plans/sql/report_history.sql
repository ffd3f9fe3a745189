WITH {{clean_bars}},
{{winning_rows}},
recent AS (
    SELECT isin, trade_date, 'bars' AS origin,
           last(start_price ORDER BY trade_time NULLS LAST, start_price)
               FILTER (start_price IS NOT NULL) AS closing_price,
           coalesce(sum(traded_volume), 0)::BIGINT AS traded_volume
    FROM clean_bars
    WHERE isin IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY isin, trade_date
),
days AS (
    FROM recent
    UNION ALL
    SELECT isin, trade_date, 'archive', if(isnan(closing_price_eur), NULL, closing_price_eur), daily_traded_volume
    FROM winning_rows ANTI JOIN recent USING (isin, trade_date)
),
linked AS (SELECT *, lag(closing_price) OVER (PARTITION BY isin ORDER BY trade_date) AS previous FROM days)
SELECT * EXCLUDE (previous),
       CASE WHEN isfinite(previous) AND previous <> 0
            THEN (closing_price - previous) / previous * 100 END AS change_prev_close_pct
FROM linked
