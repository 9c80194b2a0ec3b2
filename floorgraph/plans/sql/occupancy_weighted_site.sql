-- Room with the least headcount-weighted summed length from all rooms; weights from current surveys.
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
, u AS (
    SELECT o.* FROM room_occupancy o
    WHERE occupants IS NOT NULL
      AND EXISTS (SELECT 1 FROM graph_rooms g WHERE g.graph_id = o.graph_id AND g.stanza_id = o.stanza_id)),
cur AS (
    SELECT graph_id, stanza_id, arg_max(occupants, (surveyed_at, survey_id)) AS occupants FROM u GROUP BY ALL),
rm AS (SELECT DISTINCT graph_id, stanza_id, geom.x AS x, geom.y AS y FROM graph_rooms),
wt AS (
    SELECT rm.graph_id, rm.x, rm.y, sum(cur.occupants) AS weight
    FROM rm JOIN cur USING (graph_id, stanza_id) GROUP BY ALL),
src AS (
    SELECT n.graph_id, n.node_id, coalesce(wt.weight, 0) AS weight
    FROM nodes n LEFT JOIN wt ON wt.graph_id = n.graph_id AND wt.x = n.x AND wt.y = n.y WHERE n.is_room),
tot AS (
    SELECT d.graph_id, d.node, sum(d.dist * src.weight) AS total
    FROM d JOIN src ON src.graph_id = d.graph_id AND src.node_id = d.source GROUP BY ALL),
c AS (
    SELECT n.graph_id, n.x, n.y, tot.total,
           row_number() OVER (PARTITION BY n.graph_id ORDER BY tot.total, n.x, n.y) AS rn
    FROM nodes n JOIN tot ON tot.graph_id = n.graph_id AND tot.node = n.node_id WHERE n.is_room AND tot.total <> 0)
SELECT graph_id, x, y, total * 51 / 5594.0 AS total FROM c WHERE rn = 1
