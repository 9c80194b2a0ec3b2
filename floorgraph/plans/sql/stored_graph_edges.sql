-- Undirected edges between link ends, least stored length, number of collapsed links.
WITH e AS (SELECT graph_id, geom[1] AS a, geom[-1] AS b, st_length FROM graph_links),
o AS (
    SELECT graph_id,
           CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN a ELSE b END AS p,
           CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN b ELSE a END AS q,
           st_length
    FROM e)
SELECT graph_id, p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2, min(st_length) AS length,
       min(st_length) * 51 / 5594.0 AS time, count(*) AS copies
FROM o GROUP BY graph_id, p.x, p.y, q.x, q.y
