-- Nodes and room nodes per graph.
WITH pts AS (
    SELECT graph_id, geom.x AS x, geom.y AS y, true AS is_room FROM graph_rooms
    UNION ALL SELECT graph_id, geom[1].x, geom[1].y, false FROM graph_links
    UNION ALL SELECT graph_id, geom[-1].x, geom[-1].y, false FROM graph_links
), n AS (SELECT graph_id, x, y, bool_or(is_room) AS is_room FROM pts GROUP BY graph_id, x, y)
SELECT graph_id, count(*) AS nodes, count(*) FILTER (WHERE is_room) AS rooms FROM n GROUP BY graph_id
