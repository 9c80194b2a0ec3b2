-- Latest usable survey per known room, ties to the greater survey id.
WITH u AS (
    SELECT o.* FROM room_occupancy o
    WHERE occupants IS NOT NULL
      AND EXISTS (SELECT 1 FROM graph_rooms g WHERE g.graph_id = o.graph_id AND g.stanza_id = o.stanza_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY graph_id, stanza_id ORDER BY surveyed_at DESC, survey_id DESC) AS rn,
             count(*) OVER (PARTITION BY graph_id, stanza_id) AS surveys FROM u)
SELECT graph_id, stanza_id, occupants, surveyed_at, surveys FROM r WHERE rn = 1
