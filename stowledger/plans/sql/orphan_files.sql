-- The stored files that no existing fileset holds.
-- uses: held_files
SELECT file.id AS originalfile_id, name, size AS size_bytes, count(entry.originalfile) AS entries,
       CASE WHEN entries = 0 THEN 'no_entry'
            WHEN count(entry.fileset) > 0 THEN 'missing_fileset' ELSE 'null_fileset' END AS reason
FROM originalfile file
LEFT JOIN filesetentry entry ON entry.originalfile = file.id
WHERE file.id NOT IN (SELECT originalfile_id FROM held_files)
GROUP BY file.id, name, size
