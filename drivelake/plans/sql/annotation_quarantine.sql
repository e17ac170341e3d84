SELECT token, split, reason FROM (SELECT a.token, a.split, CASE WHEN a.sample_token IS NULL OR a.sample_token NOT IN (SELECT token FROM scene_sample WHERE token IS NOT NULL) THEN 'orphan_sample' WHEN a.instance_token IS NULL OR a.instance_token NOT IN (SELECT token FROM object_instance WHERE token IS NOT NULL) THEN 'orphan_instance' WHEN a.visibility_token IS NULL OR a.visibility_token NOT IN (SELECT token FROM visibility WHERE token IS NOT NULL) THEN 'no_visibility' WHEN coalesce(len(a.translation) <> 3, true) OR coalesce(len(a.size) <> 3, true) OR coalesce(len(a.rotation) <> 4, true) THEN 'bad_geometry' END AS reason FROM sample_annotation a) WHERE reason IS NOT NULL
