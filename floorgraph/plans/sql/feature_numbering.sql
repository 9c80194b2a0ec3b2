-- Storey number by layer name and space number by gid of every outline feature with geometry.
WITH f AS (
    SELECT DISTINCT ON (upload_id, gid) upload_id, gid, layer, geom FROM cad_lines
    WHERE layer LIKE '%superfici_attuali_perimetro%'
      AND layer NOT IN ('PT_N d-s superfici attuali perimetro', 'PT_N d-s superfici attuali perimetro bar')),
floors AS (SELECT upload_id, layer, dense_rank() OVER (PARTITION BY upload_id ORDER BY layer COLLATE "C") AS floor_no
           FROM (SELECT DISTINCT upload_id, layer FROM f))
SELECT f.upload_id, f.gid, f.layer, floors.floor_no,
       row_number() OVER (PARTITION BY f.upload_id, f.layer ORDER BY f.gid) AS space_no
FROM f JOIN floors USING (upload_id, layer) WHERE f.geom IS NOT NULL
