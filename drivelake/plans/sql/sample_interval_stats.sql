WITH rows AS (SELECT DISTINCT scene_token, token, timestamp FROM scene_sample
              WHERE scene_token IS NOT NULL AND timestamp IS NOT NULL),
gaps AS (SELECT scene_token,
                timestamp - lag(timestamp) OVER (PARTITION BY scene_token ORDER BY timestamp, token) AS gap
         FROM rows)
SELECT scene_token, count(*) AS intervals, avg(gap) / 1000.0 AS mean_interval_ms,
       max(gap) / 1000.0 AS max_interval_ms, count(*) FILTER (WHERE gap > 1000000) AS long_gaps
FROM gaps WHERE gap IS NOT NULL GROUP BY scene_token
