-- The deepest directory that lies above all of a fileset's paths.
-- uses: directory_pieces, directories_above
WITH totals AS (SELECT fileset_id, count(*) AS paths, count(DISTINCT pieces) AS directories
                FROM directory_pieces GROUP BY ALL),
above AS (SELECT fileset_id, directory, depth, count(*) AS paths FROM directories_above GROUP BY ALL)
SELECT fileset_id, coalesce(arg_max(directory, depth), '') AS import_root, coalesce(max(depth), 0) AS root_depth,
       paths, directories
FROM totals LEFT JOIN above USING (fileset_id, paths)
GROUP BY fileset_id, paths, directories
