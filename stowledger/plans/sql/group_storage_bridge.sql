-- Each group's way from its stored to its present bytes.
-- uses: sized_filesets
WITH old AS (SELECT fileset_id, group_id, coalesce(total_bytes, 0) AS bytes
             FROM fileset_inventory WHERE deleted_at IS NULL),
new AS (SELECT fileset_id, group_id, total_bytes AS bytes FROM sized_filesets),
moved AS (
    SELECT old.group_id AS origin, new.group_id AS destination, old.bytes
    FROM old JOIN new USING (fileset_id) WHERE old.group_id IS DISTINCT FROM new.group_id
), postings(group_id, kind, bytes) AS (
    SELECT group_id, 'opening', bytes FROM old
    UNION ALL SELECT group_id, 'added', bytes FROM new ANTI JOIN old USING (fileset_id)
    UNION ALL SELECT group_id, 'removed', bytes FROM old ANTI JOIN new USING (fileset_id)
    UNION ALL SELECT destination, 'in', bytes FROM moved
    UNION ALL SELECT origin, 'out', bytes FROM moved
    UNION ALL SELECT new.group_id, 'resized', new.bytes - old.bytes FROM old JOIN new USING (fileset_id)
    UNION ALL SELECT group_id, 'closing', bytes FROM new
)
SELECT group_id,
       sum(if(kind = 'opening', bytes, 0))::BIGINT AS opening_bytes,
       sum(if(kind = 'added', bytes, 0))::BIGINT AS added_bytes,
       sum(if(kind = 'removed', bytes, 0))::BIGINT AS removed_bytes,
       sum(if(kind = 'in', bytes, 0))::BIGINT AS moved_in_bytes,
       sum(if(kind = 'out', bytes, 0))::BIGINT AS moved_out_bytes,
       sum(if(kind = 'resized', bytes, 0))::BIGINT AS resized_bytes,
       sum(if(kind = 'closing', bytes, 0))::BIGINT AS closing_bytes
FROM postings
GROUP BY group_id
