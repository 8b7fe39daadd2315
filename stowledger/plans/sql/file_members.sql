-- Each fileset id's distinct existing files, with the smallest path under which each was entered.
SELECT entry.fileset AS fileset_id, file.id AS originalfile_id, min(entry.clientpath) AS client_path,
       file.name AS original_name, file.size AS size_bytes
FROM originalfile file
JOIN filesetentry entry ON entry.originalfile = file.id
GROUP BY ALL
