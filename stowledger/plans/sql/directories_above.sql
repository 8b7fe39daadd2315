-- Each held file once for every directory above it.
-- uses: directory_pieces
SELECT fileset_id, size_bytes, array_to_string(pieces[:depth], '/') AS directory, depth::INTEGER AS depth
FROM (SELECT *, generate_subscripts(pieces, 1) AS depth FROM directory_pieces)
