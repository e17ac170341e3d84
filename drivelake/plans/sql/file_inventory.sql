SELECT regexp_extract(archive, '^[^-]*-(.*?)_meta', 1) AS split, split_part(string_split(member_path, '/')[2], '.', 1) AS entity, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM archive_member WHERE kind = 'file' AND len(string_split(member_path, '/')) = 2 AND string_split(member_path, '/')[1] NOT IN ('', '..') AND string_split(member_path, '/')[2] LIKE '%_.json' GROUP BY 1, 2
