-- Each owner's runs of imports that lie at most 30 minutes apart.
WITH imports AS (
    SELECT owner_id, time, time > lag(time) OVER (PARTITION BY owner_id ORDER BY time) + INTERVAL 30 MINUTE AS opens
    FROM fileset JOIN audit_event ON audit_event.id = creation_id
    WHERE owner_id IS NOT NULL AND time IS NOT NULL
)
SELECT owner_id, min(time) AS session_start, max(time) AS session_end, count(*) AS filesets
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY owner_id ORDER BY time) AS sitting FROM imports)
GROUP BY owner_id, sitting
