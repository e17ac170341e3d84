SELECT archive, member_path, 'v3.0/bronze/' || regexp_replace(archive, '\.tgz$', '') || '/' || member_path AS target_path, size_bytes, sha256 FROM (SELECT *, count(*) OVER (PARTITION BY archive, member_path) AS listed FROM archive_member) WHERE kind = 'file' AND listed = 1 AND NOT starts_with(member_path, '/') AND len(string_split(member_path, '/')) = 2 AND NOT list_contains(string_split(member_path, '/'), '') AND NOT list_contains(string_split(member_path, '/'), '..')
