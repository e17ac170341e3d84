WITH pairs AS (SELECT DISTINCT sample_token, category FROM g_objects WHERE category IS NOT NULL) SELECT a.category AS category_a, b.category AS category_b, count(*) AS samples FROM pairs a JOIN pairs b ON a.sample_token = b.sample_token AND a.category < b.category GROUP BY a.category, b.category
