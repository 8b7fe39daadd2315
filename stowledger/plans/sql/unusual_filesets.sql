-- The filesets whose log size is more than 3.5 robust deviations from their format's median.
-- uses: held_files, file_extensions
WITH sizes AS (
    SELECT fileset_id, first(extension ORDER BY size DESC NULLS LAST, originalfile_id) AS extension,
           sum(size)::BIGINT AS total_bytes
    FROM held_files JOIN file_extensions USING (originalfile_id)
    GROUP BY fileset_id
    HAVING total_bytes > 0
), centred AS (SELECT *, quantile_disc(total_bytes, 0.5) OVER (PARTITION BY extension) AS median_bytes FROM sizes)
SELECT *, 0.6745 * (ln(total_bytes) - ln(median_bytes))
          / nullif(quantile_disc(abs(ln(total_bytes) - ln(median_bytes)), 0.5) OVER (PARTITION BY extension), 0)
       AS score
FROM centred
QUALIFY abs(score) > 3.5
