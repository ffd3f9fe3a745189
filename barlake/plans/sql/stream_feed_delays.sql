WITH {{timed_bars}},
aged AS (SELECT *, date_diff('minute', moment, received_at) AS delay FROM timed_bars)
SELECT date_trunc('hour', received_at) AS received_hour,
       count(*) AS bars,
       count(*) FILTER (delay > 5) AS delayed_bars,
       avg(delay) AS mean_delay_minutes,
       max(delay) AS max_delay_minutes
FROM aged
GROUP BY received_hour
