-- Each fileset's best earlier match, from all pairs that share a signature.
-- uses: held_files
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY fileset_id) AS signatures
    FROM (SELECT DISTINCT fileset_id, original_name, size_bytes FROM held_files)
    WHERE original_name IS NOT NULL AND size_bytes > 0
), pairs AS (
    SELECT later.fileset_id, earlier.fileset_id AS match_id, later.signatures,
           count(*) AS shared_signatures, sum(size_bytes)::BIGINT AS shared_bytes
    FROM owned later JOIN owned earlier USING (original_name, size_bytes)
    WHERE earlier.fileset_id < later.fileset_id
    GROUP BY ALL
)
SELECT DISTINCT ON (fileset_id) *
FROM pairs
WHERE signatures >= 2 AND 5 * shared_signatures >= 4 * signatures
ORDER BY shared_signatures DESC, match_id
