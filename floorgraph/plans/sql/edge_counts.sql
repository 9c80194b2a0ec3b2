-- Distinct undirected edges and self-loops per graph; graphs without links have 0 and 0.
WITH pts AS (
    SELECT graph_id FROM graph_rooms UNION SELECT graph_id FROM graph_links
), e AS (
    SELECT DISTINCT graph_id, least(geom[1], geom[-1]) AS p, greatest(geom[1], geom[-1]) AS q FROM graph_links)
SELECT g.graph_id, count(e.graph_id) AS edges, count(e.graph_id) FILTER (WHERE e.p = e.q) AS loops
FROM pts g LEFT JOIN e ON e.graph_id = g.graph_id GROUP BY g.graph_id
