WITH lost AS (
  SELECT DISTINCT token, split, sample_token, timestamp
  FROM sample_data d
  WHERE NOT EXISTS (FROM scene_sample s WHERE s.token = d.sample_token)
     OR (EXISTS (FROM scene_sample s WHERE s.token = d.sample_token AND s.timestamp IS NOT NULL)
         AND NOT EXISTS (FROM scene_sample s WHERE s.token = d.sample_token
                         AND abs(s.timestamp - d.timestamp) <= 1000000))),
near AS (
  SELECT l.token, l.split, s.token AS nearest, l.timestamp - s.timestamp AS offset_us,
         row_number() OVER (PARTITION BY l.token, l.split, l.sample_token, l.timestamp
                            ORDER BY abs(l.timestamp - s.timestamp), s.timestamp, s.token) AS n
  FROM lost l JOIN scene_sample s ON s.timestamp BETWEEN l.timestamp - 1000000
                                                     AND l.timestamp + 1000000)
SELECT l.token, l.split, l.sample_token, n.nearest AS nearest_sample_token, n.offset_us
FROM lost l LEFT JOIN near n ON n.token = l.token AND n.split = l.split AND n.n = 1
