-- The bytes that each project reaches, and its part of them.
-- uses: fileset_projects
SELECT project_id, project_name, count(*) AS filesets, sum(total_bytes)::BIGINT AS reachable_bytes,
       sum(if(place = 1, total_bytes - (parts - 1) * (total_bytes // parts), total_bytes // parts))::BIGINT
           AS apportioned_bytes
FROM (
    SELECT *, count(*) OVER (PARTITION BY fileset_id) AS parts,
           row_number() OVER (PARTITION BY fileset_id ORDER BY project_id) AS place
    FROM fileset_projects
)
GROUP BY ALL
