WITH days AS (
    SELECT isin, trade_date, last(security_desc ORDER BY received_at, security_desc) AS security_desc
    FROM price_bars
    WHERE isin IS NOT NULL AND trade_date IS NOT NULL AND security_desc IS NOT NULL
    GROUP BY isin, trade_date
),
renamings AS (
    FROM days QUALIFY security_desc IS DISTINCT FROM lag(security_desc) OVER (PARTITION BY isin ORDER BY trade_date)
)
SELECT isin, (row_number() OVER history)::INTEGER AS version_no, security_desc,
       trade_date AS valid_from, lead(trade_date) OVER history AS valid_to
FROM renamings
WINDOW history AS (PARTITION BY isin ORDER BY trade_date)
