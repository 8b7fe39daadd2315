-- Files, filesets, bytes and the median size per extension.
-- uses: held_files, file_extensions
WITH holders AS (
    SELECT extension, count(DISTINCT fileset_id) AS filesets
    FROM held_files JOIN file_extensions USING (originalfile_id)
    GROUP BY extension
)
SELECT extension, count(*) AS files, count(*) FILTER (size IS NULL OR size < 0) AS unsized_files, filesets,
       sum(greatest(size, 0))::BIGINT AS total_bytes, quantile_disc(size, 0.5) FILTER (size >= 0) AS median_bytes
FROM file_extensions
SEMI JOIN held_files USING (originalfile_id)
JOIN holders USING (extension)
GROUP BY extension, filesets
