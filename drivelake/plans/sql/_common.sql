WITH
s_category AS (
  SELECT token AS uid, name AS category, description,
         regexp_extract(name, '[^.]*$') AS object
  FROM category),
s_visibility AS (
  SELECT description, uid,
         CASE WHEN regexp_matches(level, '\d+-\d+')
              THEN CAST(regexp_extract(level, '(\d+)-(\d+)', 1) AS BIGINT)
              WHEN pos <= 4 THEN [0, 40, 60, 80][pos] END AS lower_visibility,
         CASE WHEN regexp_matches(level, '\d+-\d+')
              THEN CAST(regexp_extract(level, '(\d+)-(\d+)', 2) AS BIGINT)
              WHEN pos <= 4 THEN [40, 60, 80, 100][pos] END AS higher_visibility
  FROM (SELECT description, level, TRY_CAST(token AS INTEGER) AS uid,
               row_number() OVER (ORDER BY TRY_CAST(token AS INTEGER) NULLS LAST, level) AS pos
        FROM visibility)),
s_log AS (
  SELECT token, logfile, vehicle, location,
         split_part(location, '-', 1) AS city,
         CASE WHEN strpos(location, '-') > 0 THEN split_part(location, '-', 2) END AS zone
  FROM drive_log),
s_scene AS (
  SELECT token, log_token, name AS scene_name, description FROM scene),
s_sample AS (
  SELECT token, make_timestamp(timestamp) AS timestamp_sample, scene_token FROM scene_sample),
s_sample_data AS (
  SELECT sample_token, ego_pose_token, make_timestamp(timestamp) AS timestamp_sample_data,
         is_key_frame, filename
  FROM sample_data),
s_sample_annotation AS (
  SELECT sample_token, instance_token, TRY_CAST(visibility_token AS INTEGER) AS visibility_token,
         attribute_tokens, num_lidar_pts, num_radar_pts
  FROM sample_annotation),
s_instance AS (
  SELECT token, category_token, nbr_annotations FROM object_instance),
g_context AS (
  SELECT s.token AS sample_token, l.logfile, l.vehicle, l.location, c.scene_name, c.description
  FROM s_sample s JOIN s_scene c ON s.scene_token = c.token JOIN s_log l ON c.log_token = l.token),
g_samples AS (
  SELECT d.sample_token, x.logfile, x.vehicle, x.location, x.scene_name, x.description,
         d.timestamp_sample_data, d.ego_pose_token
  FROM s_sample_data d JOIN g_context x ON d.sample_token = x.sample_token
  WHERE d.is_key_frame),
g_objects_wide AS (
  SELECT a.sample_token, i.nbr_annotations, c.category, c.description AS category_description,
         c.object, v.lower_visibility, v.higher_visibility, a.num_lidar_pts, a.num_radar_pts
  FROM s_sample_annotation a
  JOIN s_instance i ON a.instance_token = i.token
  JOIN s_category c ON i.category_token = c.uid
  JOIN s_visibility v ON a.visibility_token = v.uid),
g_objects AS (
  SELECT sample_token, nbr_annotations, category, category_description, object,
         lower_visibility, higher_visibility
  FROM g_objects_wide),
g_sample_times AS (
  SELECT sample_token, location, min(timestamp_sample_data) AS captured_at
  FROM g_samples GROUP BY sample_token, location),
g_detections AS (
  SELECT o.*, t.location, t.captured_at,
         CAST(hour(timezone(CASE split_part(t.location, '-', 1)
                              WHEN 'boston' THEN 'America/New_York'
                              WHEN 'singapore' THEN 'Asia/Singapore' END,
                            timezone('UTC', t.captured_at))) AS INTEGER) AS local_hour
  FROM g_objects_wide o JOIN g_sample_times t ON o.sample_token = t.sample_token)
