-- One accounting row per fileset.
-- uses: fileset_attribution, file_rollup, image_rollup, location_rollup
SELECT fileset_attribution.*,
       coalesce(source_file_count, 0) AS source_file_count, coalesce(image_count, 0) AS image_count,
       coalesce(uncontained_image_count, 0) AS uncontained_image_count, coalesce(total_bytes, 0) AS total_bytes,
       coalesce(source_files, '[]') AS source_files, coalesce(locations, '[]') AS locations
FROM fileset_attribution
LEFT JOIN file_rollup USING (fileset_id)
LEFT JOIN image_rollup USING (fileset_id)
LEFT JOIN location_rollup USING (fileset_id)
