-- The inventory rows that an archive plan covers, and whether each exceeds a volume of 25 GB.
SELECT fileset_id, group_id, total_bytes, total_bytes > 25000000000 AS oversize
FROM fileset_inventory
WHERE deleted_at IS NULL AND total_bytes > 0
