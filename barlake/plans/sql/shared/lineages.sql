-- Each code with the least and the current code among all that shared listings connect it to.
WITH RECURSIVE listings AS (SELECT DISTINCT isin, security_id FROM price_bars WHERE isin IS NOT NULL),
reach(isin, relative_isin) AS (
    SELECT isin, isin FROM listings
    UNION
    SELECT reach.isin, far.isin
    FROM reach JOIN listings near ON near.isin = relative_isin JOIN listings far USING (security_id)
),
last_dates AS (SELECT isin AS relative_isin, max(trade_date) AS last_date FROM price_bars GROUP BY isin)
SELECT isin, min(relative_isin) AS lineage_isin, count(*) AS codes,
       first(relative_isin ORDER BY last_date DESC NULLS LAST, relative_isin) AS current_isin
FROM reach JOIN last_dates USING (relative_isin)
GROUP BY isin
