-- 2 * edges / nodes per graph.
WITH pts AS (
    SELECT graph_id, geom.x AS x, geom.y AS y FROM graph_rooms
    UNION SELECT graph_id, geom[1].x, geom[1].y FROM graph_links
    UNION SELECT graph_id, geom[-1].x, geom[-1].y FROM graph_links
), n AS (SELECT graph_id, count(*) AS n FROM pts GROUP BY graph_id),
e AS (SELECT graph_id, count(*) AS m FROM (
    SELECT DISTINCT graph_id, least(geom[1], geom[-1]) AS p, greatest(geom[1], geom[-1]) AS q FROM graph_links)
    GROUP BY graph_id)
SELECT n.graph_id, 2.0 * coalesce(m, 0) / n AS average_degree FROM n LEFT JOIN e USING (graph_id)
