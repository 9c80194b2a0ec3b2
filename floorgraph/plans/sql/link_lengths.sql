-- Summed segment length of every stored link against its stored integer length.
WITH l AS (
    SELECT graph_id, id, st_length,
           coalesce(list_sum(list_transform(range(2, len(geom) + 1),
               lambda i: sqrt((geom[i].x - geom[i - 1].x) ^ 2 + (geom[i].y - geom[i - 1].y) ^ 2))), 0.0) AS length
    FROM graph_links)
SELECT graph_id, id, st_length, length, floor(length) = st_length AS agrees FROM l
