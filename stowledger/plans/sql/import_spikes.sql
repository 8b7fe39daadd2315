-- Each group's import days against the 28 days before.
-- uses: sized_filesets
WITH days AS (
    SELECT group_id, imported_at::DATE AS day, count(*) AS filesets, sum(total_bytes)::BIGINT AS day_bytes
    FROM sized_filesets
    WHERE imported_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT days.*, coalesce(sum(earlier.day_bytes), 0)::BIGINT AS prior_bytes, count(earlier.day)::INTEGER AS prior_days
    FROM days
    LEFT JOIN days earlier
        ON earlier.group_id IS NOT DISTINCT FROM days.group_id AND days.day - earlier.day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, prior_bytes > 0 AND day_bytes::HUGEINT * prior_days > prior_bytes::HUGEINT * 5 AS is_spike FROM compared
