-- Imports per group and day.
SELECT group_id, time::DATE AS day, count(*) AS filesets, min(time) AS first_import_at, max(time) AS last_import_at
FROM fileset JOIN audit_event ON audit_event.id = creation_id
WHERE time IS NOT NULL
GROUP BY ALL
