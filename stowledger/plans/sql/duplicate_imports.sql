-- The filesets whose sorted list of names and sizes equals an earlier one's.
-- uses: held_files
WITH contents AS (
    SELECT fileset_id, owner_id, list_sort(list({name: original_name, size: size_bytes})) AS content,
           count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes
    FROM held_files JOIN fileset ON id = fileset_id
    GROUP BY fileset_id, owner_id
    HAVING bool_and(original_name IS NOT NULL AND size_bytes IS NOT NULL)
)
SELECT fileset_id, first(fileset_id) OVER copies AS original_id, files, total_bytes,
       coalesce(owner_id = first(owner_id) OVER copies, false) AS same_owner
FROM contents
WINDOW copies AS (PARTITION BY content ORDER BY fileset_id)
QUALIFY fileset_id > original_id
