-- The three best candidates per graph for each siting variant.
WITH RECURSIVE pts AS (
    SELECT graph_id, geom.x AS x, geom.y AS y, true AS is_room FROM graph_rooms
    UNION ALL SELECT graph_id, geom[1].x, geom[1].y, false FROM graph_links
    UNION ALL SELECT graph_id, geom[-1].x, geom[-1].y, false FROM graph_links
), nodes AS (
    SELECT graph_id, x, y, bool_or(is_room) AS is_room,
           row_number() OVER (PARTITION BY graph_id ORDER BY x, y) AS node_id
    FROM pts GROUP BY graph_id, x, y
), e AS (
    SELECT l.graph_id, n1.node_id AS src, n2.node_id AS dst, min(l.st_length) AS w
    FROM graph_links l
    JOIN nodes n1 ON n1.graph_id = l.graph_id AND n1.x = l.geom[1].x AND n1.y = l.geom[1].y
    JOIN nodes n2 ON n2.graph_id = l.graph_id AND n2.x = l.geom[-1].x AND n2.y = l.geom[-1].y
    GROUP BY ALL
), arcs AS (
    SELECT graph_id, src, dst, min(w) AS w FROM (
        SELECT graph_id, src, dst, w FROM e WHERE src <> dst
        UNION ALL SELECT graph_id, dst, src, w FROM e WHERE src <> dst) GROUP BY ALL
), d(graph_id, source, node, dist) USING KEY (graph_id, source, node) AS (
    SELECT graph_id, node_id, node_id, 0::BIGINT FROM nodes
    UNION ALL
    SELECT d.graph_id, d.source, a.dst, min(d.dist + a.w)
    FROM d
    JOIN arcs a ON a.graph_id = d.graph_id AND a.src = d.node
    LEFT JOIN recurring.d r ON r.graph_id = d.graph_id AND r.source = d.source AND r.node = a.dst
    WHERE r.dist IS NULL OR d.dist + a.w < r.dist
    GROUP BY d.graph_id, d.source, a.dst
)
, tot AS (
    SELECT d.graph_id, d.node, s.is_room AS from_room, sum(d.dist) AS total
    FROM d JOIN nodes s ON s.graph_id = d.graph_id AND s.node_id = d.source GROUP BY ALL),
per AS (
    SELECT n.graph_id, n.x, n.y, n.is_room,
           coalesce(sum(t.total) FILTER (WHERE t.from_room), 0) AS rooms_total,
           coalesce(sum(t.total), 0) AS all_total
    FROM nodes n LEFT JOIN tot t ON t.graph_id = n.graph_id AND t.node = n.node_id GROUP BY ALL),
cand AS (
    SELECT graph_id, 'room_to_room' AS variant, x, y, rooms_total AS total FROM per WHERE is_room AND rooms_total <> 0
    UNION ALL SELECT graph_id, 'all_to_room', x, y, all_total FROM per WHERE is_room AND all_total <> 0
    UNION ALL SELECT graph_id, 'all_to_all', x, y, all_total FROM per WHERE all_total * 51 > 5594),
r AS (SELECT *, row_number() OVER (PARTITION BY graph_id, variant ORDER BY total, x, y) AS rank FROM cand)
SELECT graph_id, variant, rank, x, y, total * 51 / 5594.0 AS total FROM r WHERE rank <= 3
