-- One door per distinct leaf geometry: least gid, copies, midpoint of the ends.
WITH f AS (
    SELECT DISTINCT ON (upload_id, gid) upload_id, gid, layer, subclasses, geom FROM cad_lines),
l AS (
    SELECT upload_id, gid, geom[1][1] AS a, geom[-1][-1] AS b,
           coalesce(list_sum(list_transform(geom, lambda p: coalesce(list_sum(list_transform(range(2, len(p) + 1),
               lambda i: sqrt((p[i].x - p[i - 1].x) ^ 2 + (p[i].y - p[i - 1].y) ^ 2))), 0.0))), 0.0) AS length
    FROM f WHERE layer LIKE '%porte%' AND subclasses = 'AcDbEntity:AcDbLine' AND geom IS NOT NULL),
doors AS (
    SELECT upload_id, min(gid) AS gid, a, b, count(DISTINCT gid) AS copies
    FROM l WHERE length > 0.5 GROUP BY upload_id, a, b)
SELECT upload_id, gid, (a.x + b.x) / 2 AS cx, (a.y + b.y) / 2 AS cy, copies FROM doors
