-- The files that cover 1000 evenly spaced marks.
WITH line AS (
    SELECT id AS originalfile_id, name, size AS size_bytes, (sum(size) OVER (ORDER BY id) - size)::BIGINT AS start_byte
    FROM originalfile
    WHERE size > 0
), positions AS (SELECT (2 * unnest(range(1000)) + 1) * sum(size_bytes) // 2000 AS position FROM line)
SELECT line.*, count(*)::INTEGER AS marks
FROM line JOIN positions ON position >= start_byte AND position < start_byte + size_bytes
GROUP BY ALL
