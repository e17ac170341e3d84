SELECT * FROM g_samples WHERE sample_token IN (
  SELECT sample_token
  FROM (SELECT sample_token, rank() OVER (ORDER BY count(*) DESC) AS rank
        FROM g_detections GROUP BY sample_token, location, captured_at, local_hour)
  WHERE rank <= 20)
