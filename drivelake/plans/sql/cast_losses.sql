WITH texts AS (
  SELECT 'drive_log' AS table_name, 'date_captured' AS column_name, 'date' AS target_type,
         date_captured AS text, regexp_full_match(trim(date_captured), '\d{4}-\d{2}-\d{2}')
           AND TRY_CAST(trim(date_captured) AS DATE) IS NOT NULL AS fits FROM drive_log
  UNION ALL SELECT 'visibility', 'token', 'int', token, regexp_full_match(trim(token), '[+-]?[0-9]+')
           AND TRY_CAST(trim(token) AS INTEGER) IS NOT NULL FROM visibility
  UNION ALL SELECT 'sample_annotation', 'visibility_token', 'int', visibility_token,
         regexp_full_match(trim(visibility_token), '[+-]?[0-9]+')
           AND TRY_CAST(trim(visibility_token) AS INTEGER) IS NOT NULL FROM sample_annotation)
SELECT table_name, column_name, target_type, count(text) AS filled,
       count(*) FILTER (WHERE text IS NOT NULL AND NOT fits) AS lost, min(text) FILTER (WHERE text IS NOT NULL AND NOT fits) AS example
FROM texts GROUP BY ALL
