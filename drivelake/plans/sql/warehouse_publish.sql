SELECT 'drive_v3_0' AS database, 'samples' AS table_name, (SELECT count(*) FROM g_samples) AS rows UNION ALL SELECT 'drive_v3_0', 'objects', (SELECT count(*) FROM g_objects)
