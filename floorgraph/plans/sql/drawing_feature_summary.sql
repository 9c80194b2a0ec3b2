-- Per upload: outline features, door leaf lines, NULL geometries, corridor labels and storeys.
WITH l AS (SELECT DISTINCT ON (upload_id, gid) upload_id, gid, layer, subclasses, geom FROM cad_lines),
p AS (SELECT DISTINCT ON (upload_id, gid) upload_id, gid, text, geom FROM cad_points),
ls AS (
    SELECT upload_id,
           count(*) FILTER (WHERE layer LIKE '%superfici_attuali_perimetro%'
               AND layer NOT IN ('PT_N d-s superfici attuali perimetro', 'PT_N d-s superfici attuali perimetro bar'))
               AS outline_features,
           count(*) FILTER (WHERE layer LIKE '%porte%' AND subclasses = 'AcDbEntity:AcDbLine') AS door_leaves,
           count(*) FILTER (WHERE geom IS NULL) AS null_lines,
           count(DISTINCT layer) FILTER (WHERE layer LIKE '%superfici_attuali_perimetro%'
               AND layer NOT IN ('PT_N d-s superfici attuali perimetro', 'PT_N d-s superfici attuali perimetro bar'))
               AS storeys
    FROM l GROUP BY upload_id),
ps AS (
    SELECT upload_id, count(*) FILTER (WHERE geom IS NULL) AS null_points,
           count(*) FILTER (WHERE text ILIKE '%corridoio%') AS corridor_labels
    FROM p GROUP BY upload_id),
ids AS (SELECT upload_id FROM l UNION SELECT upload_id FROM p)
SELECT ids.upload_id, coalesce(outline_features, 0) AS outline_features, coalesce(door_leaves, 0) AS door_leaves,
       coalesce(null_lines, 0) + coalesce(null_points, 0) AS null_geometry,
       coalesce(corridor_labels, 0) AS corridor_labels, coalesce(storeys, 0) AS storeys
FROM ids LEFT JOIN ls USING (upload_id) LEFT JOIN ps USING (upload_id)
