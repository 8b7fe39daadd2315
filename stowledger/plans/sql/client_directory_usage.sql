-- Files, bytes and filesets below every client directory.
-- uses: directories_above
SELECT directory, depth, count(*) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(DISTINCT fileset_id) AS filesets
FROM directories_above
GROUP BY ALL
