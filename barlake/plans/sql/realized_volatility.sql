WITH {{timed_bars}},
slots AS (
    SELECT isin, trade_date, time_bucket(INTERVAL 5 MINUTES, moment) AS slot,
           last(start_price ORDER BY moment, start_price) AS price
    FROM timed_bars
    WHERE isfinite(start_price) AND start_price > 0
    GROUP BY ALL
),
steps AS (SELECT *, ln(price / lag(price) OVER (PARTITION BY isin, trade_date ORDER BY slot)) AS step FROM slots)
SELECT isin, trade_date, count(*) AS moves,
       sqrt(sum(step * step)) AS realized_volatility, max(abs(step)) AS largest_move
FROM steps
WHERE step IS NOT NULL
GROUP BY isin, trade_date
