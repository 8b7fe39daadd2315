-- Each held file that has a path, with the pieces of its directory.
-- uses: held_files
SELECT fileset_id, size_bytes,
       [piece FOR piece IN regexp_split_to_array(client_path, '[/\\]')[:-2] IF piece <> ''] AS pieces
FROM held_files
WHERE client_path IS NOT NULL
