SELECT DISTINCT token AS scene_token, name AS scene_name FROM scene WHERE description IS NOT NULL AND list_contains(regexp_split_to_array(lower(description), '[^\p{L}\p{N}]+'), 'night') AND list_contains(regexp_split_to_array(lower(description), '[^\p{L}\p{N}]+'), 'rain')
