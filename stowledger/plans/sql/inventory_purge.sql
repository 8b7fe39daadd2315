-- Each inventory row with the store it is in once deletions before 2024 have been archived.
SELECT fileset_id, CASE WHEN year(deleted_at) < 2024 THEN 'archive' ELSE 'inventory' END AS store,
       CASE WHEN store = 'archive' THEN year(deleted_at)::INTEGER END AS archive_year,
       total_bytes, source_files, deleted_at
FROM fileset_inventory
