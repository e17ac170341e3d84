SELECT 'scene' AS child_table, 'log_token' AS fk_column, 'drive_log' AS parent_table, count(*) FILTER (WHERE log_token IS NULL OR log_token = '') AS null_rows, count(*) FILTER (WHERE log_token IS NOT NULL AND log_token <> '' AND log_token NOT IN (SELECT token FROM drive_log WHERE token IS NOT NULL)) AS orphan_rows FROM scene
UNION ALL
SELECT 'scene_sample' AS child_table, 'scene_token' AS fk_column, 'scene' AS parent_table, count(*) FILTER (WHERE scene_token IS NULL OR scene_token = '') AS null_rows, count(*) FILTER (WHERE scene_token IS NOT NULL AND scene_token <> '' AND scene_token NOT IN (SELECT token FROM scene WHERE token IS NOT NULL)) AS orphan_rows FROM scene_sample
UNION ALL
SELECT 'sample_data' AS child_table, 'sample_token' AS fk_column, 'scene_sample' AS parent_table, count(*) FILTER (WHERE sample_token IS NULL OR sample_token = '') AS null_rows, count(*) FILTER (WHERE sample_token IS NOT NULL AND sample_token <> '' AND sample_token NOT IN (SELECT token FROM scene_sample WHERE token IS NOT NULL)) AS orphan_rows FROM sample_data
UNION ALL
SELECT 'sample_annotation' AS child_table, 'sample_token' AS fk_column, 'scene_sample' AS parent_table, count(*) FILTER (WHERE sample_token IS NULL OR sample_token = '') AS null_rows, count(*) FILTER (WHERE sample_token IS NOT NULL AND sample_token <> '' AND sample_token NOT IN (SELECT token FROM scene_sample WHERE token IS NOT NULL)) AS orphan_rows FROM sample_annotation
UNION ALL
SELECT 'sample_annotation' AS child_table, 'instance_token' AS fk_column, 'object_instance' AS parent_table, count(*) FILTER (WHERE instance_token IS NULL OR instance_token = '') AS null_rows, count(*) FILTER (WHERE instance_token IS NOT NULL AND instance_token <> '' AND instance_token NOT IN (SELECT token FROM object_instance WHERE token IS NOT NULL)) AS orphan_rows FROM sample_annotation
UNION ALL
SELECT 'object_instance' AS child_table, 'category_token' AS fk_column, 'category' AS parent_table, count(*) FILTER (WHERE category_token IS NULL OR category_token = '') AS null_rows, count(*) FILTER (WHERE category_token IS NOT NULL AND category_token <> '' AND category_token NOT IN (SELECT token FROM category WHERE token IS NOT NULL)) AS orphan_rows FROM object_instance
UNION ALL
SELECT 'sample_annotation' AS child_table, 'visibility_token' AS fk_column, 'visibility' AS parent_table, count(*) FILTER (WHERE visibility_token IS NULL OR visibility_token = '') AS null_rows, count(*) FILTER (WHERE visibility_token IS NOT NULL AND visibility_token <> '' AND visibility_token NOT IN (SELECT token FROM visibility WHERE token IS NOT NULL)) AS orphan_rows FROM sample_annotation
