-- The inventory that four yearly runs build from nothing.
-- uses: fileset_snapshot
WITH written AS (
    FROM (SELECT *, make_timestamp(unnest([2022, 2023, 2024, 2025]), 1, 1, 0, 0, 0) AS run_time FROM fileset_snapshot)
    WHERE imported_at < run_time OR year(run_time) = 2025
    QUALIFY min(total_bytes) OVER (PARTITION BY run_time) >= 0
)
SELECT fileset_id, source_file_count, image_count, total_bytes,
       min(run_time) AS first_seen_at, max(run_time) AS last_seen_at, NULL::TIMESTAMP AS deleted_at
FROM written
GROUP BY ALL
