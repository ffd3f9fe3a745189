WITH seen AS (SELECT DISTINCT isin, trade_date FROM price_bars WHERE isin IS NOT NULL AND trade_date IS NOT NULL),
pairs AS (
    SELECT isin, trade_date AS last_seen, lead(trade_date) OVER (PARTITION BY isin ORDER BY trade_date) AS next_seen
    FROM seen
)
SELECT isin, last_seen, next_seen, count(*)::INTEGER AS missed_days
FROM pairs JOIN (SELECT DISTINCT trade_date FROM seen) ON trade_date > last_seen AND trade_date < next_seen
GROUP BY ALL
