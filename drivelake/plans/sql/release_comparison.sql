WITH cells AS (
  SELECT location, category, lower_visibility,
         count(*) FILTER (WHERE captured_at < TIMESTAMP '2018-10-01') AS n0,
         count(*) FILTER (WHERE captured_at >= TIMESTAMP '2018-10-01') AS n1,
         count(*) FILTER (WHERE captured_at < TIMESTAMP '2018-10-01' AND mismatch) AS m0,
         count(*) FILTER (WHERE captured_at >= TIMESTAMP '2018-10-01' AND mismatch) AS m1
  FROM (SELECT *, (coalesce(num_lidar_pts, 0) > 0) <> (coalesce(num_radar_pts, 0) > 0) AS mismatch
        FROM g_detections)
  GROUP BY ALL)
SELECT location, count(*) AS situations, CAST(sum(n0) AS BIGINT) AS detections_before,
       CAST(sum(n1) AS BIGINT) AS detections_after,
       sum(m0 / n0 * (n0 + n1)) / sum(n0 + n1) AS rate_before,
       sum(m1 / n1 * (n0 + n1)) / sum(n0 + n1) AS rate_after
FROM cells WHERE n0 > 0 AND n1 > 0 GROUP BY location
