-- Each fileset id's entries, rejected entries, distinct files and bytes.
-- uses: file_rollup
SELECT fileset_id, entries, rejected_entries,
       coalesce(source_file_count, 0) AS source_file_count, coalesce(total_bytes, 0) AS total_bytes
FROM (
    SELECT entry.fileset AS fileset_id, count(*) AS entries, count(*) - count(file.id) AS rejected_entries
    FROM filesetentry entry LEFT JOIN originalfile file ON file.id = entry.originalfile
    WHERE entry.fileset IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN file_rollup USING (fileset_id)
