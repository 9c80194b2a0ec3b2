-- Mean time over ordered pairs when the graph is one component with n > 1.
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
, lab AS (SELECT graph_id, node, min(source) AS component FROM d GROUP BY ALL),
g AS (SELECT graph_id, count(DISTINCT component) AS components, count(*) AS n FROM lab GROUP BY ALL),
s AS (SELECT graph_id, sum(dist) AS total FROM d GROUP BY ALL)
SELECT g.graph_id, g.components,
       CASE WHEN g.components = 1 AND g.n > 1 THEN s.total * 51 / 5594.0 / (g.n * (g.n - 1)) END AS average_path_length
FROM g JOIN s USING (graph_id)
