-- Latest log row per plan by (uploaded_at, revision, upload_id); withdrawn plans have no row.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY uploaded_at DESC, revision DESC, upload_id DESC) AS rn,
           count(*) FILTER (WHERE action = 'load') OVER (PARTITION BY plan_id) AS revisions
    FROM drawings)
SELECT plan_id, upload_id, revision, uploaded_at, revisions FROM r WHERE rn = 1 AND action <> 'withdraw'
