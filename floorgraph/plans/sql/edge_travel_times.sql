-- Edge time with the default calibration, 0 for self-loops.
WITH e AS (
    SELECT graph_id, least(geom[1], geom[-1]) AS p, greatest(geom[1], geom[-1]) AS q, min(st_length) AS length
    FROM graph_links GROUP BY ALL)
SELECT graph_id, p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2,
       CASE WHEN p = q THEN 0.0 ELSE greatest(length * 51 / 5594.0, 0.0) END AS time
FROM e
