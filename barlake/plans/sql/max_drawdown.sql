WITH {{closes}},
falls AS (
    SELECT *, max(closing_price) OVER (PARTITION BY isin ORDER BY trade_date) AS peak, 1 - closing_price / peak AS fall
    FROM closes
),
worst AS (
    SELECT DISTINCT ON (isin) isin, fall, peak, trade_date AS trough FROM falls ORDER BY isin, fall DESC, trade_date
)
SELECT isin, fall AS max_drawdown,
       min(trade_date) FILTER (fall > 0 AND closing_price = peak) AS peak_date,
       min(trough) FILTER (fall > 0) AS trough_date,
       min(trade_date) FILTER (fall > 0 AND trade_date > trough AND closing_price >= peak) AS recovery_date
FROM worst JOIN closes USING (isin)
GROUP BY isin, fall
