-- Per graph: link rows, collapsed links, self links, length mismatches, repeated and unlinked rooms.
WITH ids AS (SELECT graph_id FROM graph_rooms UNION SELECT graph_id FROM graph_links),
ls AS (
    SELECT graph_id, count(*) AS link_rows,
           count(*) FILTER (WHERE geom[1] = geom[-1]) AS self_links,
           count(*) FILTER (WHERE st_length <> floor(coalesce(list_sum(list_transform(range(2, len(geom) + 1),
               lambda i: sqrt((geom[i].x - geom[i - 1].x) ^ 2 + (geom[i].y - geom[i - 1].y) ^ 2))), 0.0))) AS length_mismatch
    FROM graph_links GROUP BY graph_id),
es AS (
    SELECT graph_id, count(*) AS edge_rows FROM (
        SELECT DISTINCT graph_id, least(geom[1], geom[-1]) AS p, greatest(geom[1], geom[-1]) AS q FROM graph_links)
    GROUP BY graph_id),
rs AS (SELECT graph_id, count(*) AS room_rows, count(DISTINCT geom) AS distinct_rooms FROM graph_rooms GROUP BY graph_id),
ends AS (SELECT graph_id, geom[1] AS p FROM graph_links UNION SELECT graph_id, geom[-1] FROM graph_links),
ul AS (
    SELECT graph_id, count(*) AS unlinked_rooms FROM (
        SELECT DISTINCT graph_id, geom AS p FROM graph_rooms
        EXCEPT SELECT graph_id, p FROM ends) GROUP BY graph_id)
SELECT ids.graph_id, coalesce(link_rows, 0) AS link_rows, coalesce(link_rows, 0) - coalesce(edge_rows, 0) AS collapsed,
       coalesce(self_links, 0) AS self_links, coalesce(length_mismatch, 0) AS length_mismatch,
       coalesce(room_rows, 0) AS room_rows, coalesce(room_rows, 0) - coalesce(distinct_rooms, 0) AS repeated_rooms,
       coalesce(unlinked_rooms, 0) AS unlinked_rooms
FROM ids LEFT JOIN ls USING (graph_id) LEFT JOIN es USING (graph_id) LEFT JOIN rs USING (graph_id)
LEFT JOIN ul USING (graph_id)
