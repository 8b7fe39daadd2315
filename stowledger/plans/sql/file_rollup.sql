-- Each fileset id's file count, bytes and file list.
-- uses: file_members
SELECT fileset_id, count(*) AS source_file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       to_json(list({name: original_name, client_path: client_path} ORDER BY originalfile_id))::VARCHAR AS source_files
FROM file_members
GROUP BY fileset_id
