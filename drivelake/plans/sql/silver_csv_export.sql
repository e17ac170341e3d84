SELECT 'category' AS table_name, (SELECT count(*) FROM category) AS rows_exported UNION ALL SELECT 'visibility', (SELECT count(*) FROM visibility) UNION ALL SELECT 'log', (SELECT count(*) FROM drive_log) UNION ALL SELECT 'scene', (SELECT count(*) FROM scene) UNION ALL SELECT 'sample', (SELECT count(*) FROM scene_sample) UNION ALL SELECT 'sample_data', (SELECT count(*) FROM sample_data) UNION ALL SELECT 'sample_annotation', (SELECT count(*) FROM sample_annotation) UNION ALL SELECT 'instance', (SELECT count(*) FROM object_instance)
