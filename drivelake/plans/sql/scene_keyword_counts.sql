SELECT word, count(DISTINCT token) AS scenes FROM (SELECT token, unnest(regexp_split_to_array(lower(description), '[^\p{L}\p{N}]+')) AS word FROM scene WHERE token IS NOT NULL AND description IS NOT NULL) WHERE word <> '' GROUP BY word
