WITH {{timed_bars}},
quotes AS (
    SELECT isin, moment AS priced_at, max(start_price) AS price
    FROM timed_bars
    WHERE isfinite(start_price) AND start_price > 0
    GROUP BY isin, moment
),
fixings AS (
    SELECT DISTINCT priced_at::DATE + unnest([TIME '10:00', TIME '13:00', TIME '16:00']) AS fixing_at FROM quotes
),
wanted AS (
    SELECT isin, fixing_at
    FROM (SELECT isin, min(priced_at) AS listed_at FROM quotes GROUP BY isin) JOIN fixings ON fixing_at >= listed_at
)
SELECT wanted.isin, fixing_at, price, priced_at, date_diff('minute', priced_at, fixing_at) AS age_minutes
FROM wanted ASOF JOIN quotes ON wanted.isin = quotes.isin AND fixing_at >= priced_at
