SELECT DISTINCT sample_token, location FROM g_samples WHERE sample_token NOT IN (SELECT sample_token FROM g_objects WHERE sample_token IS NOT NULL)
