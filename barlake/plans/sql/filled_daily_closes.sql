WITH {{closes}},
calendar AS (
    SELECT isin, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM closes
    GROUP BY isin
)
SELECT calendar.isin, calendar_date, trade_date AS priced_on, closing_price,
       (calendar_date - trade_date)::INTEGER AS days_stale
FROM calendar ASOF JOIN closes ON calendar.isin = closes.isin AND calendar_date >= trade_date
