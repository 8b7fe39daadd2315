-- The names and sizes that several files have.
SELECT name, size AS size_bytes, count(*) AS copies, min(id) AS keep_id, (sum(size) - size)::BIGINT AS redundant_bytes
FROM originalfile
WHERE name IS NOT NULL AND size > 0
GROUP BY name, size
HAVING copies > 1
