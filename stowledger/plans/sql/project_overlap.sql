-- The pairs of projects with filesets in common.
-- uses: fileset_projects
WITH members AS (SELECT *, count(*) OVER (PARTITION BY project_id) AS filesets FROM fileset_projects)
SELECT a.project_id AS project_a, b.project_id AS project_b, count(*) AS shared_filesets,
       sum(a.total_bytes)::BIGINT AS shared_bytes, count(*) / (max(a.filesets + b.filesets) - count(*)) AS overlap
FROM members a JOIN members b ON a.fileset_id = b.fileset_id AND a.project_id < b.project_id
GROUP BY ALL
