WITH {{timed_bars}},
marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY isin ORDER BY moment) + INTERVAL 30 MINUTES AS after_pause
    FROM timed_bars
),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY isin ORDER BY moment) AS burst_no FROM marked)
SELECT isin, min(moment) AS burst_start, max(moment) AS burst_end, count(*) AS bars,
       coalesce(sum(traded_volume), 0)::BIGINT AS traded_volume
FROM numbered
GROUP BY isin, burst_no
