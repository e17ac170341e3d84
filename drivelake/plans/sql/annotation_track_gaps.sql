WITH RECURSIVE pairs AS (SELECT DISTINCT token, prev FROM scene_sample WHERE token IS NOT NULL),
per AS (SELECT token, count(*) AS n, max(prev) AS prev1, bool_or(prev IS NULL) AS has_null FROM pairs GROUP BY token),
step AS (
  SELECT per.token,
         CASE WHEN per.n = 1 AND NOT per.has_null AND per.prev1 <> '' AND k.token IS NOT NULL
              THEN per.prev1 END AS parent,
         per.n > 1 AS ambiguous
  FROM per LEFT JOIN per k ON k.token = per.prev1),
walk(start, cur, steps, path) AS (
  SELECT token, token, 0, [token] FROM step
  UNION ALL
  SELECT w.start, s.parent, w.steps + 1, list_append(w.path, s.parent)
  FROM walk w JOIN step s ON s.token = w.cur
  WHERE s.parent IS NOT NULL AND NOT list_contains(w.path, s.parent)),
last AS (SELECT start, arg_max(cur, steps) AS cur, max(steps) AS steps FROM walk GROUP BY start),
seq AS (
SELECT l.start AS token,
       CASE WHEN NOT a.ambiguous AND e.parent IS NULL THEN l.cur END AS head_token,
       CASE WHEN NOT a.ambiguous AND e.parent IS NULL THEN CAST(l.steps AS BIGINT) END AS position
FROM last l JOIN step a ON a.token = l.start JOIN step e ON e.token = l.cur),
pairs_ann AS (SELECT DISTINCT instance_token, sample_token FROM sample_annotation WHERE instance_token IS NOT NULL),
spans AS (
  SELECT a.instance_token, q.head_token, min(q.position) AS first_position,
         max(q.position) AS last_position, count(DISTINCT q.position) AS annotated_samples
  FROM pairs_ann a JOIN seq q ON q.token = a.sample_token
  WHERE q.position IS NOT NULL
  GROUP BY a.instance_token, q.head_token)
SELECT instance_token, head_token AS chain_head, first_position, last_position, annotated_samples,
       last_position - first_position + 1 - annotated_samples AS missing_samples
FROM spans WHERE last_position - first_position + 1 - annotated_samples > 0
