WITH pairs AS (SELECT DISTINCT token, next FROM scene_sample WHERE next IS NOT NULL AND next <> '') SELECT p.token, p.next, CASE WHEN NOT EXISTS (SELECT 1 FROM scene_sample s WHERE s.token = p.next) THEN 'missing_next' ELSE 'prev_mismatch' END AS problem FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM scene_sample s WHERE s.token = p.next AND s.prev = p.token)
