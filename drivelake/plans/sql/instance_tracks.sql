WITH pairs AS (SELECT DISTINCT instance_token, sample_token FROM sample_annotation WHERE instance_token IS NOT NULL), seen AS (SELECT p.instance_token, min(s.timestamp) AS t0, max(s.timestamp) AS t1 FROM pairs p JOIN scene_sample s ON s.token = p.sample_token AND s.timestamp IS NOT NULL GROUP BY p.instance_token), counts AS (SELECT instance_token, count(DISTINCT token) AS annotations, count(DISTINCT sample_token) AS samples FROM sample_annotation WHERE instance_token IS NOT NULL GROUP BY instance_token) SELECT c.instance_token, c.annotations, c.samples, make_timestamp(t0) AS first_seen, make_timestamp(t1) AS last_seen, (t1 - t0) / 1000000.0 AS duration_s FROM counts c LEFT JOIN seen USING (instance_token)
