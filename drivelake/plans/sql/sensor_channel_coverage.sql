WITH pairs AS (SELECT DISTINCT CASE WHEN strpos(filename, '/') > 0 THEN string_split(filename, '/')[-2] END AS channel, sample_token FROM sample_data WHERE is_key_frame AND sample_token IS NOT NULL), total AS (SELECT count(DISTINCT sample_token) AS n FROM sample_data WHERE is_key_frame AND sample_token IS NOT NULL) SELECT channel, count(*) AS samples, (SELECT n FROM total) AS key_frame_samples, count(*) / (SELECT n FROM total) AS coverage FROM pairs GROUP BY channel
