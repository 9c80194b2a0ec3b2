-- Distinct exact coordinates of room points and link ends per graph, numbered in (x, y) order.
WITH pts AS (
    SELECT graph_id, geom.x AS x, geom.y AS y, true AS is_room FROM graph_rooms
    UNION ALL SELECT graph_id, geom[1].x, geom[1].y, false FROM graph_links
    UNION ALL SELECT graph_id, geom[-1].x, geom[-1].y, false FROM graph_links
), n AS (SELECT graph_id, x, y, bool_or(is_room) AS is_room FROM pts GROUP BY graph_id, x, y)
SELECT graph_id, x, y, row_number() OVER (PARTITION BY graph_id ORDER BY x, y) AS node_id, is_room FROM n
