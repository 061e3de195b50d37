WITH starts AS (
  SELECT *, coalesce(ts - lag(ts) OVER by_time >= INTERVAL 30 MINUTE, true) AS starts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW by_time AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM starts)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_events, count(*) FILTER (event_type = 'purchase') AS n_purchases,
       coalesce(sum(value) FILTER (event_type = 'purchase' AND NOT isnan(value)), 0) AS purchase_value
FROM numbered GROUP BY user_id, session
