WITH rows AS (
  SELECT c.name AS category, a.token, a.attribute_tokens
  FROM sample_annotation a JOIN object_instance i ON a.instance_token = i.token
  JOIN category c ON i.category_token = c.token),
totals AS (SELECT category, count(DISTINCT token) AS n FROM rows GROUP BY category),
used AS (SELECT category, token, unnest(attribute_tokens) AS attribute_token FROM rows)
SELECT u.category, u.attribute_token, count(DISTINCT token) AS annotations,
       count(DISTINCT token) / any_value(t.n) AS share
FROM used u JOIN totals t USING (category)
GROUP BY u.category, u.attribute_token
