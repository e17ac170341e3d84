WITH placed AS (
  SELECT row_number() OVER () AS n, a.sample_token, c.category, t.captured_at,
         a.translation[1] AS x, a.translation[2] AS y
  FROM sample_annotation a
  JOIN s_instance i ON a.instance_token = i.token
  JOIN s_category c ON i.category_token = c.uid
  JOIN s_visibility v ON TRY_CAST(a.visibility_token AS INTEGER) = v.uid
  JOIN g_sample_times t ON a.sample_token = t.sample_token),
positions AS (
  SELECT DISTINCT d.sample_token, make_timestamp(d.timestamp) AS taken,
         e.translation[1] AS px, e.translation[2] AS py
  FROM sample_data d JOIN ego_pose e ON d.ego_pose_token = e.token
  WHERE d.is_key_frame AND isfinite(e.translation[1]) AND isfinite(e.translation[2])),
nearest AS (
  SELECT n, category, min(sqrt((px - x) ** 2 + (py - y) ** 2))
                        FILTER (WHERE isfinite(x) AND isfinite(y)) AS distance
  FROM placed LEFT JOIN positions p ON p.sample_token = placed.sample_token AND taken = captured_at
  GROUP BY n, category)
SELECT category, CAST(floor(distance / 10) * 10 AS BIGINT) AS distance_from,
       count(*) AS detections
FROM nearest GROUP BY ALL
