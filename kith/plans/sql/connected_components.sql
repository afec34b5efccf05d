-- Connected components: each id with the smallest id a chain of links reaches.
WITH RECURSIVE e AS (
  SELECT DISTINCT user_id AS u, f AS v
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
), und AS (SELECT u, v FROM e UNION SELECT v, u FROM e),
verts AS (
  SELECT user_id AS x FROM friend_lists
  UNION SELECT f FROM (SELECT unnest(friends) AS f FROM friend_lists) WHERE f IS NOT NULL
), label(x, c) USING KEY (x) AS (
  SELECT x, x FROM verts
  UNION
  SELECT und.v, min(changed.c)
  FROM label AS changed JOIN und ON und.u = changed.x
  JOIN recurring.label AS cur ON cur.x = und.v
  GROUP BY und.v, cur.c
  HAVING min(changed.c) < cur.c
)
SELECT x AS user_id, c AS component FROM label
