-- For each instrument and day, the archived row of the newest snapshot.
FROM report_archive
QUALIFY row_number() OVER (PARTITION BY isin, trade_date ORDER BY snapshot_key DESC) = 1
