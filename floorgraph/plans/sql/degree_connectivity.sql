-- Time-weighted average neighbour degree per degree: a ratio of sums; a self-loop counts once above, twice below.
WITH pts AS (
    SELECT graph_id, geom.x AS x, geom.y AS y FROM graph_rooms
    UNION SELECT graph_id, geom[1].x, geom[1].y FROM graph_links
    UNION SELECT graph_id, geom[-1].x, geom[-1].y FROM graph_links
), e AS (
    SELECT graph_id, least(geom[1], geom[-1]) AS p, greatest(geom[1], geom[-1]) AS q, min(st_length) * 51 / 5594.0 AS w
    FROM graph_links GROUP BY ALL
), ends AS (SELECT graph_id, p.x AS x, p.y AS y FROM e UNION ALL SELECT graph_id, q.x, q.y FROM e),
deg AS (
    SELECT pts.graph_id, pts.x, pts.y, count(ends.x) AS k
    FROM pts LEFT JOIN ends ON ends.graph_id = pts.graph_id AND ends.x = pts.x AND ends.y = pts.y GROUP BY ALL),
arcs AS (
    SELECT graph_id, p AS u, q AS v, w, false AS loop FROM e WHERE p <> q
    UNION ALL SELECT graph_id, q, p, w, false FROM e WHERE p <> q
    UNION ALL SELECT graph_id, p, p, w, true FROM e WHERE p = q),
contrib AS (
    SELECT a.graph_id, du.k AS degree, a.w * dv.k AS num, CASE WHEN a.loop THEN 2 * a.w ELSE a.w END AS den
    FROM arcs a
    JOIN deg du ON du.graph_id = a.graph_id AND du.x = a.u.x AND du.y = a.u.y
    JOIN deg dv ON dv.graph_id = a.graph_id AND dv.x = a.v.x AND dv.y = a.v.y),
s AS (SELECT graph_id, degree, sum(num) AS num, sum(den) AS den FROM contrib GROUP BY ALL),
present AS (SELECT DISTINCT graph_id, k AS degree FROM deg)
SELECT p.graph_id, p.degree, CASE WHEN coalesce(s.den, 0) = 0 THEN 0.0 ELSE s.num / s.den END AS value
FROM present p LEFT JOIN s USING (graph_id, degree)
