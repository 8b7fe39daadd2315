-- Each group's ten largest filesets.
-- uses: sized_filesets
SELECT group_id, (row_number() OVER (in_group ORDER BY total_bytes DESC, fileset_id))::INTEGER AS place,
       fileset_id, owner_id, username, total_bytes,
       CASE WHEN sum(total_bytes) OVER in_group > 0 THEN total_bytes / sum(total_bytes) OVER in_group END AS group_share
FROM sized_filesets
WINDOW in_group AS (PARTITION BY group_id)
QUALIFY place <= 10
