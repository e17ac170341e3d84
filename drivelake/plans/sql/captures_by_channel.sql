SELECT channel, fileformat, count(DISTINCT token) AS captures, count(DISTINCT token) FILTER (WHERE is_key_frame) AS key_frames FROM (SELECT CASE WHEN strpos(filename, '/') > 0 THEN string_split(filename, '/')[-2] END AS channel, fileformat, token, is_key_frame FROM sample_data) GROUP BY channel, fileformat
