-- Degree (self-loop counts 2) over n - 1 for every node; NULL in a one-node graph.
WITH pts AS (
    SELECT graph_id, geom.x AS x, geom.y AS y FROM graph_rooms
    UNION SELECT graph_id, geom[1].x, geom[1].y FROM graph_links
    UNION SELECT graph_id, geom[-1].x, geom[-1].y FROM graph_links
), n AS (SELECT graph_id, count(*) AS n FROM pts GROUP BY graph_id),
e AS (SELECT DISTINCT graph_id, least(geom[1], geom[-1]) AS p, greatest(geom[1], geom[-1]) AS q FROM graph_links),
ends AS (SELECT graph_id, p.x AS x, p.y AS y FROM e UNION ALL SELECT graph_id, q.x, q.y FROM e),
d AS (SELECT graph_id, x, y, count(*) AS k FROM ends GROUP BY ALL)
SELECT pts.graph_id, pts.x, pts.y, CASE WHEN n.n > 1 THEN coalesce(d.k, 0) / (n.n - 1.0) END AS value
FROM pts JOIN n USING (graph_id) LEFT JOIN d ON d.graph_id = pts.graph_id AND d.x = pts.x AND d.y = pts.y
