-- The runs of numbers missing from each numbered series.
-- uses: held_files
WITH frames AS (
    SELECT fileset_id,
           unnest(regexp_extract(original_name, '(?s)^(|.*[^0-9])([0-9]{1,9})\.([^.]*)$',
                                 ['prefix', 'digits', 'suffix']))
    FROM held_files
)
SELECT fileset_id, prefix, suffix, digits::BIGINT + 1 AS gap_start,
       lead(digits::BIGINT) OVER (PARTITION BY fileset_id, prefix, suffix ORDER BY digits::BIGINT) - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing
FROM frames
WHERE digits <> ''
QUALIFY missing > 0
