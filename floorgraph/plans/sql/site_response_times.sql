-- Walking time from each graph's room-to-room site to every room, slowest first.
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
    SELECT d.graph_id, d.node, sum(d.dist) AS total
    FROM d JOIN nodes s ON s.graph_id = d.graph_id AND s.node_id = d.source AND s.is_room GROUP BY ALL),
c AS (
    SELECT n.graph_id, n.node_id, row_number() OVER (PARTITION BY n.graph_id ORDER BY tot.total, n.x, n.y) AS rn
    FROM nodes n JOIN tot ON tot.graph_id = n.graph_id AND tot.node = n.node_id WHERE n.is_room AND tot.total <> 0),
site AS (SELECT graph_id, node_id AS site FROM c WHERE rn = 1),
t AS (
    SELECT r.graph_id, r.x, r.y, d.dist * 51 / 5594.0 AS time, d.dist
    FROM nodes r JOIN site ON site.graph_id = r.graph_id
    LEFT JOIN d ON d.graph_id = r.graph_id AND d.source = site.site AND d.node = r.node_id
    WHERE r.is_room)
SELECT graph_id, x, y, time,
       row_number() OVER (PARTITION BY graph_id ORDER BY dist DESC NULLS LAST, x, y) AS rank
FROM t
