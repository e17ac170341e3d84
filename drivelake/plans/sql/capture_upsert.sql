SELECT * EXCLUDE (rn) FROM (SELECT * EXCLUDE (split), split AS source_split, row_number() OVER (PARTITION BY token ORDER BY CASE split WHEN 'test' THEN 0 ELSE 1 END) AS rn FROM sample_data WHERE token IS NOT NULL) WHERE rn = 1
