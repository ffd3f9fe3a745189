WITH {{winning_rows}}
SELECT isin, trade_date, * EXCLUDE (isin, trade_date) FROM winning_rows
