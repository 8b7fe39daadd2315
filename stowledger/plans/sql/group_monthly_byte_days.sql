-- Byte-days per group and month before 2025, from every single day on which a row was held.
WITH days AS (
    SELECT group_id, day, count(*) AS filesets, sum(greatest(total_bytes, 0)) AS bytes
    FROM (
        SELECT group_id, total_bytes, first_seen_at, deleted_at,
               unnest(range(first_seen_at::DATE::TIMESTAMP, TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) AS day
        FROM fileset_inventory
    )
    WHERE first_seen_at <= day AND (deleted_at IS NULL OR deleted_at > day)
    GROUP BY ALL
)
SELECT group_id, date_trunc('month', day)::DATE AS month, sum(filesets)::BIGINT AS fileset_days,
       sum(bytes)::DECIMAL(38, 0) AS byte_days, max(bytes)::BIGINT AS peak_bytes
FROM days
GROUP BY ALL
