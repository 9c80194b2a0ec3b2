-- Text points whose text contains 'corridoio' in any case.
SELECT DISTINCT ON (upload_id, gid) upload_id, gid, geom.x AS x, geom.y AS y, text
FROM cad_points WHERE text ILIKE '%corridoio%' AND geom IS NOT NULL
