-- Storey layers per upload, numbered by layer name, with distinct feature counts.
WITH l AS (
    SELECT upload_id, layer, count(DISTINCT gid) AS features FROM cad_lines
    WHERE layer LIKE '%superfici_attuali_perimetro%'
      AND layer NOT IN ('PT_N d-s superfici attuali perimetro', 'PT_N d-s superfici attuali perimetro bar')
    GROUP BY ALL)
SELECT upload_id, layer, row_number() OVER (PARTITION BY upload_id ORDER BY layer COLLATE "C") AS floor_no, features FROM l
