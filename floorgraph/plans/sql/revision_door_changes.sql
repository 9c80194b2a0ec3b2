-- Door leaves added or removed between consecutive loads of each plan.
WITH f AS (
    SELECT DISTINCT ON (upload_id, gid) upload_id, gid, layer, subclasses, geom FROM cad_lines),
l AS (
    SELECT upload_id, geom[1][1] AS a, geom[-1][-1] AS b,
           coalesce(list_sum(list_transform(geom, lambda p: coalesce(list_sum(list_transform(range(2, len(p) + 1),
               lambda i: sqrt((p[i].x - p[i - 1].x) ^ 2 + (p[i].y - p[i - 1].y) ^ 2))), 0.0))), 0.0) AS length
    FROM f WHERE layer LIKE '%porte%' AND subclasses = 'AcDbEntity:AcDbLine' AND geom IS NOT NULL),
leaves AS (SELECT DISTINCT upload_id, a, b FROM l WHERE length > 0.5),
o AS (
    SELECT plan_id, upload_id,
           lag(upload_id) OVER (PARTITION BY plan_id ORDER BY uploaded_at, revision, upload_id) AS prev_upload
    FROM drawings WHERE action = 'load'),
pairs AS (SELECT plan_id, prev_upload AS from_upload, upload_id AS to_upload FROM o WHERE prev_upload IS NOT NULL),
before AS (SELECT pairs.*, a, b FROM pairs JOIN leaves ON leaves.upload_id = pairs.from_upload),
after AS (SELECT pairs.*, a, b FROM pairs JOIN leaves ON leaves.upload_id = pairs.to_upload),
ch AS (
    (SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM after))
    UNION ALL
    (SELECT *, 'added' AS change FROM (SELECT * FROM after EXCEPT SELECT * FROM before)))
SELECT plan_id, from_upload, to_upload, a.x AS ax, a.y AS ay, b.x AS bx, b.y AS "by", change FROM ch
